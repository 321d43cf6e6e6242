"""The secret scan on texts with credentials made up for the test."""

from __future__ import annotations

import random
import re
import string

from keyflow.llm import secret_scan

COLUMNS = "doc_id long, text string, spans int, base_spans string"


def _key(rng: random.Random) -> str:
    """A key of a format made up for the test."""
    return "zq_" + "".join(rng.choices(string.ascii_letters + string.digits, k=30))


def _plain_patterns(text: str) -> list[tuple[str, int, int]]:
    """The patterns as plainly as they can be written."""
    rules = [
        ("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    found = [(m.start(), n, m.end()) for n, (_, rule, group, least) in enumerate(rules) for m in re.finditer(rule, text) if len(m[group]) >= least]
    return [(rules[n][0], a, b) for a, n, b in sorted(found)]


def test_patterns_on_random_texts():
    rng = random.Random(1)
    pieces = ["token", "Secret", "API_KEY", "apikey", "passwd", "PASSWORD", "toKen", "=", ":", " ", "  ", '"', "'", ".", "abc", "x1/+", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "é", "\n", "deadbeef"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert secret_scan.pattern_spans(text) == _plain_patterns(text), text


def test_a_format_learnt_from_assignments_is_found_without_them(spark):
    rng = random.Random(2)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.choice([4, 7, 18]))) for _ in range(30)) + f" http://www.example.com/{rng.randint(1, 9**9)}/page-{rng.randint(1, 99)}.html"
    texts = [f"{plain()} token = '{_key(rng)}' {plain()}" for _ in range(80)] + [plain() for _ in range(80)]
    bare = _key(rng)
    rows = [(i, t, 7, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (200, f"é {bare}. Then {plain()}", 0, ""), (201, None, 0, ""), (202, "", 0, ""), (None, plain() * 3000, 0, "")], COLUMNS)
    examples = secret_scan.example_credentials(docs)
    assert len(examples["assign"]) == 80 and set(examples) == {"assign", "ordinary"}
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs, secret_scan.Formats(examples)).collect()}
    assert [tuple(x) for x in found[200].spans] == [("assign", 2, 2 + len(bare))] and not found[200].base_spans
    assert all(r.spans == r.base_spans for i, r in found.items() if i != 200)
    assert all(len(found[i].base_spans) == (i < 80) for i in range(160))
    assert found[201].spans == found[202].spans == found[None].spans == []


def test_examples_are_bounded_and_the_same_in_any_tasks(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(f"password: {_key(rng)}",) for _ in range(900)], "text string")
    some = [secret_scan.example_credentials(docs.repartition(n), most=50) for n in (1, 7)]
    assert some[0] == some[1] and len(some[0]["assign"]) == 50


def test_states_merge_when_their_continuations_are_alike():
    rng = random.Random(4)
    automaton = secret_scan.infer("ab" * (1 + int(rng.expovariate(0.3))) for _ in range(2000))
    assert len(automaton.steps) <= 4
    assert automaton.log_likelihood("abababab") > automaton.log_likelihood("abbaabab") + 5


def test_no_texts(spark):
    none = spark.createDataFrame([], COLUMNS)
    formats = secret_scan.Formats(secret_scan.example_credentials(none))
    assert secret_scan.find_secrets(none, formats).count() == 0
    assert secret_scan.find_spans("a-run-of-characters-1234567890", formats) == ([], [])
