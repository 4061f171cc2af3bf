"""The corpus pipeline on a small made-up corpus: what each stage keeps, and that columns of any name pass through."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

WORDS = [f"w{i}" for i in range(900)]
#: Names that stages give to columns of their own.
EXTRA = ["score", "kept", "row", "_gone", "line", "rank", "class_id", "ids"]


def write_corpus(spark, folder, rows, item):
    columns = "doc_id long, text string, " + ", ".join(f"{name} string" for name in EXTRA)
    documents = spark.createDataFrame([(i, text, *(f"{name} {i}" for name in EXTRA)) for i, text in rows], columns)
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i != 24), 0) for i, _ in rows] or [(1, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, item), (8, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_its_own_faults(spark, tmp_path, monkeypatch):
    rng = random.Random(3)

    def line(n=25):
        return " ".join(rng.sample(WORDS, n))

    clean = {i: "\n".join(line() for _ in range(3)) for i in range(10)}
    item = line(40)
    own = line(40)
    rows = [*clean.items(), (20, None), (21, ""), (22, "too short"), (23, " ".join([line(10)] * 6)),
            (24, " ".join(f"#|{i}" for i in range(80))),  # unlike all trusted text
            (30, f"{own}\n{clean[0].splitlines()[1]}"),  # its second line is another document's
            (40, clean[1].replace("\n", " ")),  # a copy in one line
            (50, f"{line()}\n{line(9)} {item} {line(9)}")]  # holds a benchmark item
    write_corpus(spark, tmp_path, rows, item)
    results, write = [], corpus_pipeline.write_table
    monkeypatch.setattr(corpus_pipeline, "write_table", lambda df, path: results.append(write(df, path)) or results[-1])
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    texts = [{r.doc_id: r.text for r in df.collect()} for df in results[:-1]]

    assert texts[0] == {i: text for i, text in rows if not 20 <= i < 30}
    assert texts[1] == texts[0] | {30: own}
    assert texts[2] == {i: text for i, text in texts[1].items() if i != 40}
    assert texts[3] == {i: text for i, text in texts[2].items() if i != 50}
    for df in results[:-1]:
        assert df.columns == ["doc_id", "text", *EXTRA]
        assert all(r[name] == f"{name} {r.doc_id}" for r in df.collect() for name in EXTRA)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert encoded.keys() == texts[3].keys()
    for i, text in texts[3].items():
        assert encoded[i].ids == library.encode(text, add_special_tokens=False).ids
        assert encoded[i].decoded == library.decode(encoded[i].ids, skip_special_tokens=False)


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    write_corpus(spark, tmp_path, [], "an item")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
