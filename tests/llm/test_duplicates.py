"""Line and document de-duplication and benchmark search against brute force on small made-up texts."""

import random

import numpy as np
import pyarrow as pa

from touchline.llm import decontamination, line_dedup, near_duplicates

random.seed(4)
WORDS = [f"w{i}" for i in range(400)]


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return words


def test_repeated_lines_are_those_like_an_earlier_line(spark):
    base = [random.choices(WORDS, k=random.choice([1, 3, 4, 5, 6, 20, 40, 90, 150])) for _ in range(80)]
    texts = ["\n".join(" ".join(edited(x, random.randint(0, len(x) // 7 + 1))) for x in random.choices(base, k=random.randint(0, 5)))
             for _ in range(200)]
    rows = list(enumerate([*texts, None, "", "\n \n", texts[0]]))
    df = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, line long")
    expected, seen = set(), []
    for i, text in rows:
        for k, line in enumerate((text or "").split("\n")):
            words = set(line.split())
            if any(len(words & y) >= 0.8 * len(words | y) - 1e-9 for y in seen if words):
                expected.add((i, k))
            seen.append(words)
    assert {tuple(r) for r in line_dedup.repeated_lines(df).collect()} == expected
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}
    assert left[0] == texts[0] and left[200] is None and left[201] == "" and 203 not in left


def test_templated_lines_find_their_one_repeat(spark):
    # Made-up lines: one rare word each family, and a common word that differs from line to line.
    families = [[f"rare{k} home {x}" for x in random.sample(WORDS, 300)] for k in range(10)]
    repeats = [f"{x[-1].split()[-1]} home rare{k}" for k, x in enumerate(families)]
    rows = [(0, "\n".join(" ".join(WORDS) for _ in range(600)))]
    rows += [(1 + i, line) for i, line in enumerate([*sum(families, []), *repeats])]
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.doc_id} == set(range(3001, 3011))


def test_lines_compared_again_meet_all_their_partners(spark):
    # Made-up sets of word numbers, spread over many tasks; each of the last 300 is like one of the first.
    sets = [sorted(random.sample(range(3000), 12)) for _ in range(300)]
    sets += [sorted({*x[:4], *x[5:], random.randrange(3000)}) for x in sets]
    rows = [(i, np.array(x, np.uint32).tobytes()) for i, x in enumerate(sets)]
    distinct = spark.createDataFrame(rows, "place long, words binary").repartition(7)
    lines = spark.range(0, 600, 2).toDF("later")
    expected = {i for i in range(0, 600, 2) if any(len({*sets[i]} & {*y}) >= 0.8 * len({*sets[i]} | {*y}) for y in sets[:i])}
    # As for large tables: joins are planned as shuffles, and turn out small enough for a broadcast when they run.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        pairs = line_dedup._candidates(line_dedup._open_prefixes(distinct, lines, 0.8), 0.8)
        assert {r.later for r in line_dedup._similar(pairs, distinct, 0.8).collect()} == expected
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_lines_of_documents_with_large_ids(spark):
    ids = [-2 ** 63, -2 ** 50, 5, 2 ** 39, 2 ** 40 + 7, 2 ** 60 + 9, 2 ** 63 - 1]
    rows = [(i, f"own line of number {k}x\nthe line that all of them share") for k, i in enumerate(ids)]
    documents = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in line_dedup.repeated_lines(documents).collect()} == {(i, 1) for i in ids[1:]}
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents).collect()}
    assert left == {i: text if i == ids[0] else text.split("\n")[0] for i, text in rows}


def test_copies_share_a_class_and_other_texts_stand_alone(spark):
    originals = [random.choices(WORDS, k=120) for _ in range(20)]
    rows = [(i, " ".join(x)) for i, x in enumerate(originals)]
    rows += [(100 + i, " ".join(edited(originals[i % 5], 1))) for i in range(60)]
    rows += [(200, " ".join(originals[7])), (300, None), (301, ""), (302, ""), (303, "two words"), (304, "two words")]
    got = dict(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {i: i for i in [*range(20), 300, 301, 302, 303]} | {100 + i: i % 5 for i in range(60)} | {200: 7, 304: 303}


def test_copies_among_templated_pages_share_a_class(spark):
    # Made-up pages of one template, about 0.75 alike. Twenty have one partner that is more than 0.8 alike.
    template = [f"t{i}" for i in range(400)]
    rows = [(i, " ".join([*template, *(f"p{i}x{k}" for k in range(66))])) for i in range(600)]
    rows += [(1000 + i, " ".join([*template, *(f"p{i}x{k}" for k in range(20)), *(f"q{i}x{k}" for k in range(46))])) for i in range(20)]
    got = dict(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {i: i for i in range(600)} | {1000 + i: i for i in range(20)}


def test_repeated_passages_do_not_part_copies(spark):
    articles = [" ".join(random.choices(WORDS, k=120)) for _ in range(20)]
    rows = [*enumerate(articles), *((100 + i, f"{x}\n{x}\n{x}") for i, x in enumerate(articles))]
    got = dict(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {i: i % 100 for i, _ in rows}


def test_edited_benchmark_items_are_found(spark):
    items = [(i, " ".join(random.choices(WORDS, k=40))) for i in range(30)]
    noise = " ".join(random.choices(WORDS, k=50))
    rows = [(i, f"{noise} {' '.join(edited(t.split(), i % 6))}\n{noise}") for i, t in items] + [(90, noise), (91, None), (92, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), (None, "x")], "item_id long, text string")
    found = decontamination.find_items(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}
    assert all(r.edits <= r.doc_id % 6 for r in found)
    assert decontamination.find_items(documents, benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_in_any_case(spark):
    item = "Die Große Straße führt über ΟΔΟΣ zum Stadion und the home side kicks off at noon on Sunday"
    rows = [(1, f"x {item.upper()} y"), (2, item.lower()), (3, item), (4, "THE HOME SIDE")]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 7, 1, 0), (2, 7, 0, 0), (3, 7, 0, 0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0


def test_edit_distance_is_that_of_the_best_stretch():
    words = decontamination.word_hashes(pa.array(["a b c d", "x y a c d z"]))[0]
    assert decontamination.best_edit_distance(words[:4], words[4:]) == 1
