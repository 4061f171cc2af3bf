"""Secret scans against Python's own regular expressions. All secrets in this file are made up for the tests."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm import queries, secret_scan

PARTS = ["token", "secret", "PassWord", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "abc", "abcdef", "f", "é", "🙂", "AKIA",
         "ABCDEFGH12345678", "0123456789abcdef", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "eyJ", ".", "ghp_", "xoxb-", "://", "@",
         "sk_live_", "AIza", "0" * 12, "\n"]
SCANNER = secret_scan.Scanner(secret_scan.RULES)


def reference(text, rules=secret_scan.RULES):
    return sorted((m.start(), i, m.end()) for i, r in enumerate(rules) for m in re.finditer(r.pattern, text)
                  if re.fullmatch(r.confirm, m[0]))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([p for p in PARTS if p.isascii()]), max_size=30))
def test_spans_match_regular_expressions(parts):
    assert SCANNER.spans("".join(parts).encode()) == reference("".join(parts))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "ab?", "(?:a|bc)+", "[^a]{2}", "c{1,3}", "(?i:B)", r"\.", "a*b"]), min_size=1, max_size=4),
       st.text("abcBC.", max_size=40))
def test_any_rule_finds_its_longest_matches(parts, text):
    # These patterns have one way to match from a place, or their longest match is also the first that is tried.
    pattern = "".join(parts)
    got = secret_scan.Scanner((secret_scan.Rule("any", pattern),)).spans(text.encode())
    free, expected = 0, []
    for start in range(len(text)):
        ends = [end for end in range(start + 1, len(text) + 1) if re.fullmatch(pattern, text[start:end])]
        if start >= free and ends:
            free = ends[-1]
            expected.append((start, 0, free))
    assert got == expected


def test_document_secrets(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randint(0, 25)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "é token='abcdefg' "), (1002, "é token='abcdefg' "), (1003, "x" * 2_000_000 + " AKIA" + "Z" * 16)]
    (spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, secrets string")
     .write.parquet(str(tmp_path / "documents.parquet")))
    got = queries.document_secrets(spark, str(tmp_path)).collect()
    kinds, expected = [r.kind for r in secret_scan.RULES], []
    for i, text in rows:
        spans = reference(text or "")
        base = [s for s in spans if s[1] < 3]
        written = [",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in some) for some in (base, spans)]
        expected.append((i, *[sum(k == n for _, k, _ in spans) for n in range(3)], hashlib.sha256(written[0].encode()).hexdigest(), written[1]))
    assert sorted(map(tuple, got)) == sorted(expected)


def test_empty_table(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
