"""Text operators against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import chat, decontaminate, language_model, packing, quality, similar, storage, token_store, tokens, url_filter, warc
from changeflow.llm.html_text import extract_text, visible_text
from changeflow.llm.storage import stored
from changeflow.session import run_folder, session_setting

WORDS = [f"w{i}" for i in range(300)]


def text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Null, empty, blank, short, long, copied and nearly copied texts."""
    base = text(1, 300)
    texts = [None, "", " \n\t ", "one two", "ONE two", text(2, 20_000), base, base, base.replace("w7 ", "new "), base.upper() + "\n",
             "#$% " * 80, "a b c\n" * 40, "it's 3² été\n\n  end"]
    texts += [text(k, 60 + k) for k in range(10, 60)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With further columns whose names the operators use for their own."""
    made = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "s", "x", 1) for i, t in rows]
    return spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_words string, component int")


def words(t: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))


def test_text_statistics(spark, docs, rows):
    def plain(t):
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        lines = [x for x in t.split("\n") if x.split()]
        grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        counts = Counter(grams)
        again = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(3)}
        return len(w), sum(map(len, w)), sum(x in "#*$%&|<>" for x in t), len(lines) - len(set(lines)), len(again)

    judged = {r.doc_id: r for r in quality.judge_quality(spark, docs).collect()}
    assert {i: tuple(judged[i])[1:6] for i, _ in rows} == {i: plain(t) for i, t in rows}
    assert all(not r.kept for r in judged.values() if r.base_failed)


def test_long_texts_without_repeats_have_none(spark):
    docs = spark.range(1).selectExpr("id as doc_id", "array_join(transform(sequence(1, 5000000), x -> conv(x, 10, 36)), ' ') as text")
    found = quality.text_statistics(docs, ["doc_id"]).first()
    assert (found.n_words, found.n_repeat_words) == (5_000_000, 0)


def test_texts_do_not_move_to_their_verdicts(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c", "en", "web", 5)], "doc_id long, text string, lang string, source string, n int")
    kept = quality.keep_good_documents(spark, docs)
    kept.explain()
    plan = capsys.readouterr().out
    assert kept.schema == docs.schema and "doc_id" in plan and "LeftAnti" not in plan


def test_rows_without_id_are_judged_one_by_one(spark):
    made = [(None, text(i, 100), "en", "s") for i in range(20)] + [(None, "too short", "en", "s"), (None, None, None, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    assert sorted(r.text for r in quality.keep_good_documents(spark, docs).collect()) == sorted(r[1] for r in made[:20])
    items = spark.createDataFrame([(1, text(3, 100))], "item_id long, text string")
    left = decontaminate.drop_leaking_documents(spark, docs, items)
    assert left.count() == 21 and left.where(F.col("text") == text(3, 100)).count() == 0


def test_outliers_of_a_group_are_rejected(spark):
    plain = [(i, text(i, 100 + i % 50), "en", "s") for i in range(200)]
    junk = [(1000 + i, re.sub(" ", "$$$ ", text(i, 100)), "en", "s") for i in range(5)]
    rows = spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good_documents(spark, rows).collect()} == set(range(200))


def test_lists_of_fragments_go_and_long_texts_stay(spark):
    plain = [(i, text(i, 100 + i % 50), "en", "s") for i in range(200)]
    plain += [(200, text(200, 20_000), "en", "s"), (201, text(201, 60_000), "en", "s")]
    # Made-up fragments between bars, in a fifth of the group.
    junk = [(1000 + i, re.sub("((?: ?[^ ]+){3})", r"\1 |", text(i, 120)), "en", "s") for i in range(50)]
    rows = spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good_documents(spark, rows).collect()} == set(range(202))


def test_similar_documents_match_all_pairs(spark, docs, rows):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.link_similar(spark, docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_model_counts_exactly_and_beats_single_words(spark, docs, rows):
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    told = {i: [*words(t), None] for i, t in rows}
    counts = Counter(w for i, t in told.items() if not held[i] for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in language_model.score_documents(spark, docs).collect():
        own = told[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), n)
        assert r.base_score == pytest.approx(base) and r.score <= 0


def test_weights_prefer_the_better_estimate():
    weights = language_model.learn_weights(np.array([3]), np.array([100.0]), np.array([[0.9, 0.01]]))
    assert weights[3, 0] > 0.95


def test_reordered_passages_leak(spark):
    item = text(5, 40).split()
    moved = " ".join([*text(6, 50).split(), *item[20:], "between", *item[:20], *text(7, 50).split()])
    docs = spark.createDataFrame([(1, moved), (2, text(8, 200)), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(spark, docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in found] == [(1, 9, 1.0, 2)]
    assert decontaminate.find_leaks(spark, docs, items.limit(0)).count() == 0


def test_short_items_leak_as_whole_runs(spark):
    docs = spark.createDataFrame([(1, "Two words"), (2, "two other words"), (3, "so two words, two words"), (4, "two"), (5, "words")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two words"), (8, "TWO  words"), (9, "a b c d")], "item_id long, text string")
    for more in (items, items.union(spark.createDataFrame([(10, text(5, 40))], items.schema))):
        found = decontaminate.find_leaks(spark, docs, more).collect()
        got = sorted((r.doc_id, r.item_id, r.coverage, *map(tuple, r.tiles)) for r in found)
        assert got == [(1, 7, 1.0, (0, 0, 2)), (1, 8, 1.0, (0, 0, 2)), (3, 7, 1.0, (3, 0, 2)), (3, 8, 1.0, (3, 0, 2))]


def test_common_phrases_of_the_benchmark_remove_only_equal_documents(spark):
    docs = spark.createDataFrame([(1, "Yes"), (2, "yes, of course"), (3, "they said yes to it")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "yes")], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.find_leaks(spark, docs, items).collect()} == {1, 3}
    assert {r.doc_id for r in decontaminate.drop_leaking_documents(spark, docs, items).collect()} == {2, 3}


def test_tiles_match_a_plain_search():
    """Against a search for the longest unmarked match, started anew for every tile."""
    def plain(a, b):
        free_a, free_b, covered = set(range(len(a))), set(range(len(b))), 0
        while True:
            best = (0, 0, 0)
            for i in range(len(a)):
                for j in range(len(b)):
                    n = 0
                    while i + n in free_a and j + n in free_b and a[i + n] == b[j + n]:
                        n += 1
                    best = max(best, (n, -i, -j))
            n, i, j = best
            if n < decontaminate.SEED_WORDS:
                return covered
            free_a -= set(range(-i, n - i))
            free_b -= set(range(-j, n - j))
            covered += n

    for seed in range(40):
        rng = np.random.default_rng(seed)
        a, b = (rng.integers(0, 2 + seed % 3, n).astype(np.uint64) for n in (50, 30))
        windows = defaultdict(list)
        for i, w in enumerate(decontaminate.window_hashes(a, 5).tolist()):
            windows[w].append(i)
        places = [(j, w) for j, w in enumerate(decontaminate.window_hashes(b, 5).tolist()) if w in windows]
        tiles = decontaminate.tile(decontaminate.Runs(a), decontaminate.Runs(b), decontaminate.run_starts(a, windows, b, places))
        for i, j, n in tiles:
            assert a[i : i + n].tolist() == b[j : j + n].tolist()
        covered = [j + k for _, j, n in tiles for k in range(n)]
        assert len(covered) == len(set(covered)) == plain(a.tolist(), b.tolist())


def test_repetitive_texts_take_little_time(spark):
    docs = spark.createDataFrame([(1, "ha " * 20_000)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "ha " * 5_000)], "item_id long, text string")
    found = decontaminate.find_leaks(spark, docs, items).first()
    assert (found.coverage, len(found.tiles), found.doc_words) == (1.0, 1, 20_000)


def test_blocks_of_the_benchmark_are_done_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 10)
    made = [(i, text(i, 40)) for i in range(3)]
    docs, items = spark.createDataFrame(made, "doc_id long, text string"), spark.createDataFrame(made, "item_id long, text string")
    found = decontaminate.find_leaks(spark, docs, items)
    assert "MapInArrow" not in found._jdf.queryExecution().toString()
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (2, 2)]


def test_found_passages_are_read_without_python_processes(spark):
    made = [(i, text(i, 40)) for i in range(2)]
    docs, items = spark.createDataFrame(made, "doc_id long, text string"), spark.createDataFrame(made, "item_id long, text string")
    found = decontaminate.find_leaks(spark, docs, items)
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()
    assert found.count() == 2


def test_hashing_many_texts_takes_memory_for_few():
    texts = [text(k, 20_000) for k in range(40)]  # 3 MB
    similar.shingle_sets(texts[:1])
    tracemalloc.start()
    try:
        assert len(similar.shingle_sets(texts)) == 40
        assert tracemalloc.get_traced_memory()[1] < 25 << 20
    finally:
        tracemalloc.stop()


def test_packed_sequences_hold_all_tokens(spark, docs, rows):
    file = tokens.tokenizer_file("byte_bpe_50k.json")
    pieces = stored(spark, packing.cut_documents(docs, file, size=256), "packing-test")
    packed = packing.pack(spark, pieces, 256)
    total = sum(r.length for r in packed.collect())
    whole = packing.sequences(packed).collect()
    assert sum(len(r.ids) for r in whole) == 4 * total and max(len(r.ids) for r in whole) <= 4 * 256
    assert {r.doc_id for r in packed.collect()} == {i for i, _ in rows}
    for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.expr("offset + length")).alias("end")).collect():
        assert r.n == r.end


def test_urls_by_longest_rule(spark):
    rules = [url_filter.Rule("a.com", "/", "allow"), url_filter.Rule("a.com", "/x/", "block"), url_filter.Rule("b.a.com", "/x/", "allow")]
    urls = [None, "a.com/x/", "http://A.com/x/1?q", "http://b.a.com/x/", "http://c.a.com/y#z", "http://aa.com/x/", "http://a.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(spark, pages, rules).collect()}
    assert got == {0: (None, "allow"), 1: (None, "allow"), 2: ("a.com/x/", "block"), 3: ("b.a.com/x/", "allow"),
                   4: ("a.com/", "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_conversations_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "<|end|> <\\|"), (1, 1, "user", None), (1, 2, "assistant", "<|also|>\n"), (1, 3, "a|>b", "|x"), (2, None, None, "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.read_turns(chat.format_conversations(frame)).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert (got[1].loss_text, [tuple(t) for t in got[2].turns]) == ("<|also|>\n", [("", "")])


def test_layout_of_visible_text(spark):
    html = "<title>t</title><p>a<p>b<ul><li>c<li hidden>d<li>e</ul><table><tr><td>long<td>x<tr><td>s<td>y</table><script>z</script>"
    assert visible_text(html) == "a\n\nb\n\n- c\n- e\n\nlong  x\ns     y"
    pages = spark.createDataFrame([(1, None), (2, "")], "page_id long, html string")
    assert [r.text for r in extract_text(pages).collect()] == ["", ""]


@pytest.mark.parametrize("start", ["<body><p>", "<body>", "<p>", "<span>", "", "<img>", "</head>", "</head><body>", "<html><body>"])
def test_a_head_ends_where_the_body_starts(start):
    page = f"<html><head>\n<meta charset=x><title>t</title>\n<style>s</style> {start}text<p>more"
    assert visible_text(page) == "text\n\nmore"


def test_drawn_and_unspoken_texts_are_visible():
    drawing = "<svg> <title>t</title><defs><text>d</text></defs><g>g<text>one</text><text>t<tspan>wo</tspan></text></g><text display=none>n</text></svg>"
    assert visible_text(f"<p>a{drawing}b<i aria-hidden=true>c</i>") == "a one two bc"
    assert visible_text("<svg><path><p>after") == "after"


def test_archives_reject_record_starts_inside_payloads(spark):
    inside = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nWARC/1.1\r\n"
    made = [(i, "http://x/", None if i == 0 else inside * (i % 4) + "é" * (i % 9)) for i in range(60)]
    path = run_folder(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(made, "page_id long, url string, html string").coalesce(2), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path, range_bytes=4000).collect()}
    last = {h or "": i for i, _, h in made}
    assert len(got) == 60
    for i, _, h in made:
        body = (h or "").encode()
        first = last[h or ""]
        assert (got[i].payload_bytes, got[i].refers_to) == (len(body), None if first == i else first)
        assert first != i or bytes(got[i].payload) == body


def test_stored_tokens_come_back(spark, docs, rows):
    path, file = run_folder(spark, "tokens-test"), tokens.tokenizer_file("word_bpe_49k.json")
    token_store.write_tokens(spark, docs, path, file)
    from tokenizers import Tokenizer

    plain, at = Tokenizer.from_file(file), 0
    got = {r.doc_id: r for r in token_store.read_tokens(spark, path).collect()}
    for i, t in rows:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    assert token_store.read_document(spark, path, 3).tolist() == np.frombuffer(got[3].ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_the_tokenizers_own_within_bounded_memory(monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 4000)
    encoder, random = tokens.Encoder(tokens.tokenizer_file(name)), np.random.default_rng(5)
    # Made-up text: letters of several scripts, accents on their own, digits and all kinds of white space.
    parts = ["one", "two", "été", "e\u0301", "x²", "Straße", "привет", "日本", "12", "_a", "it's", "!?", "𝄞", " ", " ", "  ", "\n", "\n\n", "\t", "\u00a0"]
    texts = ["", "one two", "one three \n ", "\n\n  ", "one two  "]
    texts += ["".join(random.choice(parts[: 20 if i % 9 == 0 else 18], 1 + i % 90)) for i in range(400)]
    for start in range(0, len(texts), 50):
        some = texts[start : start + 50]
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.ids(some)]
        assert got == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in some]
        assert encoder.memory() <= 4000


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_every_piece_once(seed):
    counts = dict(Counter(np.random.default_rng(seed).integers(1, 101, 2000).tolist()))
    used = Counter()
    plan = packing.plan_sequences(counts, 100)
    for lengths, times in plan:
        assert sum(lengths) <= 100
        used.update({n: times * k for n, k in Counter(lengths).items()})
    assert used == counts
    total = sum(n * c for n, c in counts.items())
    assert sum(t for _, t in plan) <= 1.02 * total / 100 + 1


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, rows without an id, and a text that two ids share."""
    made = [(1, text(1, 80)), (2, text(2, 80)), (2, text(2, 80)), (3, text(1, 80)), (None, text(3, 80)), (None, None), (None, text(1, 80))]
    return spark.createDataFrame([(*r, None, None) for r in made], "doc_id long, text string, lang string, source string")


def test_similar_rows_without_id_and_repeated_ones(spark, odd):
    got = sorted(map(str, (tuple(r) for r in similar.link_similar(spark, odd).collect())))
    assert got == sorted(map(str, [(1, 76, 1), (2, 76, 2), (2, 76, 2), (3, 76, 1), (None, 76, None), (None, 0, None), (None, 76, None)]))
    kept = [r.doc_id for r in similar.keep_one_of_similar(spark, odd).collect()]
    assert sorted(kept, key=str) == [1, 2, None, None, None]


def test_documents_are_dropped_without_moving_texts(spark, docs, rows, monkeypatch):
    benchmark = spark.createDataFrame([(1, rows[20][1])], "item_id long, text string")
    drops = [lambda: similar.keep_one_of_similar(spark, docs), lambda: decontaminate.drop_leaking_documents(spark, docs, benchmark)]
    # As if the ids were too many for Spark to send them round unasked.
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for drop, gone in zip(drops, [{4, 7, 8, 9}, {20}], strict=True):
            left = drop()
            assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
            assert sorted(r.doc_id for r in left.collect()) == [i for i, _ in rows if i not in gone]
            with monkeypatch.context() as patch:
                patch.setattr(storage, "IDS_AT_HAND", 0)
                assert sorted(drop().collect()) == sorted(left.collect())


def test_every_odd_row_gets_its_result(spark, odd):
    assert language_model.score_documents(spark, odd).count() == 7
    assert quality.judge_quality(spark, odd).count() == 7
    path = run_folder(spark, "tokens-odd")
    token_store.write_tokens(spark, odd, path, tokens.tokenizer_file("word_bpe_49k.json"))
    assert token_store.read_tokens(spark, path).count() == 7
    pages = odd.selectExpr("doc_id as page_id", "lang as url", "text as html")
    path = run_folder(spark, "warc-odd")
    warc.write_archives(pages.coalesce(1), path)
    assert sorted(str(r.refers_to) for r in warc.read_archives(spark, path).collect()) == ["3"] + 6 * ["None"]


def test_deeply_nested_pages_take_linear_time():
    assert visible_text("<span>" * 20_000 + "<p>x" * 20_000 + "<td>y").count("x") == 20_000


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = run_folder(spark, "tokens-empty")
    token_store.write_tokens(spark, none, path, tokens.tokenizer_file("word_bpe_49k.json"))
    assert token_store.read_tokens(spark, path).count() == 0
    assert similar.link_similar(spark, none).count() == 0
    assert quality.judge_quality(spark, none).count() == 0
    assert language_model.score_documents(spark, none).count() == 0
