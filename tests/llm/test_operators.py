"""The corpus operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest

from keyflow.llm import (
    embedding_dedup, fingerprints, html_text, license_scan, mixing, ngram_join, packing, personal_data, toxicity, url_rules,
)
from keyflow.llm.shingles import shingle_set

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = _text(1, 200)
    edited = base.replace(base.split()[100], "changed")
    texts = [base, edited, base.upper(), _text(2, 150), None, "", " \n", "two words", "two  words", _text(3, 6000)]
    rows = [(i, t, "en", "ab"[i % 2] if i else None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_similar_texts_match_brute_force(docs, empty):
    rows = docs.collect()
    sets = {r.doc_id: set(shingle_set(r.text, 5).tolist()) for r in rows if r.doc_id is not None}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[max(a, b)] = min(group[a], group[b], group[max(a, b)])
    got = ngram_join.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id is not None} == {i: len(s) for i, s in sets.items()}
    assert sorted(r.doc_id for r in ngram_join.one_per_group(docs).where("doc_id is not null").collect()) == [0, 3, 4, 5, 6, 7, 9]
    assert ngram_join.near_duplicate_groups(empty).count() == 0


def test_similar_texts_share_more_keys_than_are_left_out():
    """Pairs exactly at the threshold, with differing shingles on both sides or on one."""
    rng = np.random.default_rng(6)
    for size in (8, 50, 130, 200, 500, 3000):
        both = -(-3 * size // 4)
        for n in range(600):
            values = rng.integers(0, 2**64, size, dtype=np.uint64)
            cut = both + (size - both) // (1 + n % 2)
            one, other = (ngram_join.sketch(np.unique(x)) for x in (values[:cut], np.r_[values[:both], values[cut:]]))
            left_out = max(len(one), len(other)) // ngram_join.COMMON_SHARE
            assert len(np.intersect1d(one, other)) > left_out


def test_variants_without_their_original_match_brute_force(spark):
    rng, base, texts = random.Random(8), _text(8, 304).split(), []
    for i in range(900):
        words = list(base)
        for at in rng.sample(range(len(words)), 6):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    sets = [shingle_set(t, 5) for t in texts]
    names, column = np.unique(np.concatenate(sets), return_inverse=True)
    holds = np.zeros((len(sets), len(names)), np.float32)
    holds[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), column] = 1
    both, sizes = holds @ holds.T, holds.sum(1)
    similar = 100 * both >= 75 * (sizes[:, None] + sizes - both)
    group, before = np.arange(len(sets)), None
    while before is None or (group != before).any():
        before, group = group, np.where(similar, group, len(sets)).min(1)
    assert 1 < len(set(group.tolist())) < len(sets)
    got = ngram_join.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group.tolist()))


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((12, 16))
    near = base + 0.1 * rng.standard_normal(base.shape)
    values = [*base.tolist(), *near.tolist(), base[0].tolist(), (2 * base[0]).tolist(), [0.0] * 16, [float("nan")] * 16, None, [None] * 16]
    rows = [(i, v, None if i == 13 else i % 2 if i < 12 else (i - 12) % 2) for i, v in enumerate(values)]
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) and r[2] is not None]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = {r[0]: {s[0] for s in sound if r in sound and s is not r and s[2] == r[2] and cosine(r[1], s[1]) >= 0.93} for r in rows}
    assert {i: r.n_links for i, r in got.items()} == {i: len(s) for i, s in links.items()}
    assert {i: r.component_id for i, r in got.items()} == {i: min({i} | s | {x for y in s for x in links[y]}) for i, s in links.items()}


def test_packing_is_a_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a  b", " a", "a ", "a \n b\tc  d", "it's 10 % é 漢字 🙂", "x" * 5000,
           "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "<|endoftext|", " <|endoftext|><|endoftext|>\n"]
    encoder = packing.Encoder(packing.read_vocabulary())
    assert all(encoder.encode(t).tolist() == tokenizer.encode(t, add_special_tokens=False).ids for t in odd)
    rows = packing.pack_documents(docs, packing.read_vocabulary(), 256).collect()
    whole, lengths = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
        whole.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert all(n == 256 or n & (n - 1) == 0 for n in lengths.values())
    for r in docs.where("doc_id is not null and doc_id != 3").collect():
        ids = [x for _, piece in sorted(whole[r.doc_id]) for x in piece]
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
    assert packing.pack_documents(empty, packing.read_vocabulary()).count() == 0


def test_packing_uses_one_python_process_a_task(docs):
    """Python steps that follow each other in a task run side by side, each with its own memory."""
    plan = packing.pack_documents(docs, packing.read_vocabulary())._jdf.queryExecution().executedPlan().toString()
    assert [part.count("MapInArrow") for part in plan.split("Exchange")] == [1, 1]


def test_mix_meets_its_targets(docs, empty):
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in plan)
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    mixed = mixing.mix_sources(docs, shards=4)
    assert mixed.columns == [*docs.columns, "shard"]
    assert sum(len(r.text.split()) for r in mixed.collect()) == pytest.approx(sum(r.taken for r in plan), abs=len(docs.columns))
    assert mixing.plan_mix(empty).count() == 0


def test_mix_plan_counts_what_the_shards_are_dealt(docs, monkeypatch):
    deal = mixing.deal_blocks
    monkeypatch.setattr(mixing, "deal_blocks", lambda *a: deal(*a).where("pass > 1"))
    fewer = sum(r.taken for r in mixing.plan_mix(docs).collect())
    monkeypatch.undo()
    assert fewer < sum(r.taken for r in mixing.plan_mix(docs).collect())


def test_urls(spark):
    urls = ["http://a.net/x", "https://B.example.NET/en/1?q#f", "http://example.com/de/2", "http://x.org/fr/", "nothing", None, "http://bad.com/spam/1", "http://good.com/1"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([(f"http://{'bad.com/spam' if i % 2 else 'good.com'}/{i}", i % 2 == 1) for i in range(40)], "url string, bad boolean")
    policy = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labelled, policy).collect()}
    assert [got[i].verdict for i in range(8)] == ["block", "allow", "block", "allow", "allow", "allow", "block", "allow"]
    assert [got[i].host for i in (1, 4, 5)] == ["b.example.net", "", ""] and got[1].path == "/en/1"
    assert url_rules.judge_urls(pages, labelled.limit(0), policy).where("verdict = 'block'").count() == 2


def test_mined_rules_equal_brute_force(spark):
    """Rules over single tokens: combinations of which no part is a rule at least as confident."""
    rng = random.Random(3)
    words = ["alpha", "bravo", "carol", "delta"]
    urls = []
    for i in range(120):
        some = [w for w in words if rng.random() < 0.5]
        if "alpha" in some:
            some.append("always")  # stands wherever alpha does
        urls.append((f"http://h{i % 3}.net/" + "/".join(some), bool(some) and rng.random() < 0.3 + 0.2 * len(some)))
    baskets = [({t for t in url.replace("://", "/").replace("-", "/").split("/")[2:] if t}, bad) for url, bad in urls]
    overall = sum(bad for _, bad in baskets) / len(baskets)
    rules = {}
    for size in range(1, 6):
        for combination in itertools.combinations([*words, "always"], size):
            fits = [bad for tokens, bad in baskets if tokens >= set(combination)]
            if sum(fits) >= 0.05 * len(baskets) and sum(fits) / len(fits) >= max(0.5, url_rules.MIN_LIFT * overall):
                rules[frozenset(combination)] = sum(fits) / len(fits)
    want = {r: round(c, 9) for r, c in rules.items() if not any(p < r and rules[p] >= c for p in rules)}
    got = {}
    for rule in url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad boolean"), 0.05).collect():
        if not any(t.startswith("host:") for alike in rule.tokens for t in alike):
            for one_each in itertools.product(*rule.tokens):
                got[frozenset(t.removeprefix("path:") for t in one_each)] = round(rule.confidence, 9)
    assert got == want and len(want) > 3


def test_urls_with_a_long_shared_path(spark):
    path = "/".join("".join(pair) * 2 for pair in itertools.islice(itertools.product("abcdefg", repeat=2), 40))
    rows = [(f"http://a.net/{path}/{i}", True) for i in range(20)] + [(f"http://b.net/{i}", False) for i in range(200)]
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    got = url_rules.judge_urls(labelled, labelled, [])
    assert got.where("bad = (verdict = 'block')").count() == len(rows)


def test_licenses(spark, docs):
    notice = license_scan.NOTICES["apache-2.0"]
    rows = spark.createDataFrame([(1, _text(5, 70) + "\n" + notice + ".\n" + _text(6, 90)), (2, notice), (3, None), (4, _text(7, 50))], "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.first_word) for r in license_scan.scan_licenses(rows).collect())
    assert got == [(1, "apache-2.0", 70), (2, "apache-2.0", 0)]
    assert license_scan.scan_licenses(docs).count() == 0


def test_usual_license_wordings(spark):
    gnu = "it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    wanted = [
        ("mit", "This project is licensed under the MIT License."),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights"),
        ("gpl-2.0", gnu.format("General Public License", "2")), ("gpl-3.0", gnu.format("General Public License", "3")),
        ("lgpl-3.0", gnu.format("Lesser General Public License", "3")), ("agpl-3.0", gnu.format("Affero General Public License", "3")),
        ("apache-2.0", "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/"), ("isc", "// SPDX-License-Identifier: ISC"),
    ]
    rows = [(i, f"{_text(i, 30 + i)} {text} {_text(i + 50, 60)}") for i, (_, text) in enumerate(wanted)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, (name, _) in enumerate(wanted)]


def test_fingerprints_show_edits():
    text = "\n".join(_text(i, 40) for i in range(30))
    edited = text.replace(_text(10, 40), "another paragraph")
    one, other = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
    assert fingerprints.likeness(one, one) == 1 and 0.85 < fingerprints.likeness(one, other) < 1
    assert fingerprints.likeness(one, fingerprints.fingerprint(_text(99, 1000))) < 0.2
    start = text.index(_text(10, 40))
    ranges = fingerprints.edited_ranges(text, edited)
    assert ranges and ranges[0][0] >= start - 64 and ranges[-1][1] <= start + 240 + 64
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") and fingerprints.edited_ranges(None, "x") == []


def test_page_text():
    page = (
        "<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class='sidebar'><p>links</p></div><article><h1>A &amp; B</h1>"
        "<p>First  <b>bold</b>\n text.<p>Second one, with more words than the first.<form><input></form><div class='comments'><p>nice</p></div>"
        "</article><footer>&copy;</footer><script>var t='</p>'</script></body></html>"
    )
    assert html_text.main_text(page) == "A & B\nFirst bold text.\nSecond one, with more words than the first."
    assert [html_text.main_text(x) for x in (None, "", "plain  text")] == ["", "", "plain text"]


def test_page_text_keeps_all_of_the_article():
    text = lambda i: _text(i, 20)
    page = (
        f"<body><nav><a href=/>Home</a></nav><main><h1>Title</h1><p>Lead</p><article><h2 id='side-effects'>Effects</h2><p>{text(1)}</p>"
        f"<section id='related-work'><p>{text(2)}</p></section><h2 id='share-capital'>Capital</h2><p>{text(3)}</p><div class='share-buttons'>Tweet</div>"
        f"<section class='comments-area' id='comments'><p>Nice</p></section></article><article><p>{text(4)}</p></article><p>After</p>"
        "<ul><li><a href=/1>One more</a><li><a href=/2>And another</a></ul></main><footer>End</footer></body>"
    )
    want = ["Title", "Lead", "Effects", text(1), text(2), "Capital", text(3), text(4), "After"]
    assert html_text.main_text(page).split("\n") == want


def test_stray_tags_take_linear_time():
    seconds = []
    for n in (10_000, 40_000):
        page = "<article>" + "<b>x" * n + "</i>" * n + "<p>text</article>"
        start = time.process_time()
        assert html_text.main_text(page).endswith("text")
        seconds.append(time.process_time() - start)
    assert seconds[1] < 10 * seconds[0]


def test_page_text_without_article_or_main():
    long = "".join(f"<p>{_text(i, 20)}</p>" for i in range(5))
    menu = "<ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul><a href=/c>One</a> | <a href=/d>Two</a>"
    page = f"<body>{menu}<h2>Section</h2><div><h1>Title</h1><p>Lead</p>bare <a href=/x>in</a> text<div>{long}</div><p>End</p></div><div><p>Further part</p></div></body>"
    want = ["Section", "Title", "Lead", "bare in text", *(_text(i, 20) for i in range(5)), "End", "Further part"]
    assert html_text.main_text(page).split("\n") == want


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    make = lambda i, toxic: " ".join([_text(i, 40), *(rng.choice(["nastyword", "vileterm", "foulish"]) for _ in range(3 * toxic)), _text(i + 999, 40)])
    sample = lambda pairs: spark.createDataFrame(pairs, "text string, toxic int")
    model = toxicity.fit(sample([(make(i, i % 4 == 0), int(i % 4 == 0)) for i in range(200)] + [(None, 0), ("", 1)]))
    rows = spark.createDataFrame([(i, make(i, i % 4 == 0), "clash") for i in range(1000, 1040)] + [(1, None, ""), (2, "", "")], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in toxicity.score_documents(rows, model).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(1000, 1040)) and got[1].predicted == got[2].predicted == 0
    span = got[1000].toxic_spans[0]
    assert make(1000, True) and rows.where("doc_id = 1000").first().text[span.start : span.end] in ("nastyword", "vileterm", "foulish")
    assert toxicity.fit(sample([])).score(np.zeros(0)) < 0.5


def test_personal_data(spark):
    text = "é a.b@x.example.com, 10.0.0.255 999.1.1.1, 4111 1111 1111 1111 +1 (988) 555-2485 @x a@b"
    spans = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485"),
    ]
    field = personal_data.fit([f"call +1 ({200 + i}) 555-{2000 + i} now" for i in range(50)] + [f"id {zlib.crc32(bytes([i])):012d}" for i in range(50)])
    assert personal_data.find_spans("or (988) 555-2485 then", field)[1] == [("phone", 3, 17)]
    rows = spark.createDataFrame([(1, text, 7), (2, None, 8), (3, "", 9)], "doc_id long, text string, spans int")
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(rows, field).collect()}
    assert masked[1].text == "é [email], [ip] 999.1.1.1, [card] [phone] @x a@b" and masked[1].spans == 7
    assert masked[2].text is None and masked[3].text == ""
    # Numbers made up for the test.
    for before in ("192.0.2.7 ", "4111 1111 1111 1111 "):
        start = len(before)
        assert ("phone", start, start + 14) in personal_data.find_spans(before + "(988) 555-2485", field)[1]
        assert ("phone", 0, 14) in personal_data.find_spans("(988) 555-2485 " + before, field)[1]


def test_numbers_of_a_log_file():
    """Every line keeps its phone number, however many spans the text holds. Numbers made up for the test."""
    field = personal_data.fit([f"call +1 ({200 + i}) 555-{2000 + i} now" for i in range(50)])
    line = "192.0.2.7 (988) 555-2485 a@b.example\n"
    base, spans = personal_data.find_spans(line * 3000, field)
    assert len(base) == 6000
    assert [s for s in spans if s[0] == "phone"] == [("phone", i * len(line) + 10, i * len(line) + 24) for i in range(3000)]


def test_fingerprint_root_is_the_root_of_its_tree():
    root = lambda text: fingerprints.fingerprint(text).split("|")[0]
    long = "\n".join(_text(i, 40) for i in range(200))
    assert root(None) == root("") and root(long) == root(str(long))
    changed = {root(long[:i] + "#" + long[i + 1 :]) for i in range(0, len(long), 997)}
    assert root(long) not in changed and len(changed) == len(range(0, len(long), 997))
    assert root(long) != hashlib.sha256(long.encode()).hexdigest()[:32]
