"""Token links against a brute-force count with both tokenizer libraries."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from touchline.llm import token_alignment

random.seed(3)
CHARACTERS = "abc ABC's 'T ''re!!' \n\t\r 09٣é ΣΑΣ ς İI ß ﬁ 中文　<>|&#🙂();{},*/ the of and token\x00\x1c\x85\xa0"
WORDS = "the of and token <|endoftext|> <s> </s> <0x41> ▁ x ; ); {\r \r }\r\n \n\n \t, can't   it's".split(" ")
ROWS = [(i, "".join(random.choices(CHARACTERS, k=random.randint(0, 60)))) for i in range(400)]
ROWS += [(i, random.choice(["", " "]).join(random.choices(WORDS, k=random.randint(0, 30)))) for i in range(400, 800)]
ROWS += [(-1, None), (-2, ""), (-3, " "), (-4, "\n"), (-5, "a" * 30_000), (-6, "one row twice"), (-6, "one row twice"), (None, "no key")]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def reference(paths):
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    found, count, best = [], Counter(), Counter()
    for key, text in ROWS:
        groups, x, y = [], a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        spelled_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in x]
        spelled_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if text and b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
            ends_a, ends_b, i, j = list(accumulate(map(len, spelled_a))), list(accumulate(map(len, spelled_b))), 0, 0
            for end in sorted({*ends_a} & {*ends_b}):
                to_a, to_b = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
                groups.append((x[i:to_a], y[j:to_b]))
                i, j = to_a, to_b
        found.append((key, groups))
        count.update({(p, q) for x, y in groups for p in x for q in y})
    for (p, _), n in count.items():
        best[p] = max(best[p], n)
    for key, groups in found:
        links = [(p, q) for x, y in groups for p in x for q in y]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield (key, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
               sum(count[k] == best[k[0]] for k in links), sum(count[k] for k in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_links_and_counts_match_brute_force(spark, paths):
    documents = spark.createDataFrame([(k, t, 7) for k, t in ROWS], "doc_id long, text string, block int").repartition(3)
    assert in_order(token_alignment.align_tokens(documents, *paths).collect()) == in_order(reference(paths))


def test_long_texts_are_encoded_in_pieces(paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "PIECE_CHARACTERS", 10)
    for (_, text), expected in zip(ROWS, reference(paths)):
        block = token_alignment.Block(token_alignment.aligner(*paths))
        block.add(1, text)
        assert block.documents[0][1:] == expected[1:5] + expected[7:]


def test_empty_table(spark, paths):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).collect() == []
