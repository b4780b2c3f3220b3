"""Operators for training text on small made-up rows, with nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import sentencepiece

from shopspark.llm import exact, main_text, mixing, neighbours, pieces, secrets, simhash, stages, toxicity, warc
from shopspark.llm.storage import Scratch

PROSE = "The river runs past the old mill and on to the sea, where boats wait for the tide to turn. "


def documents(spark, rows):
    """Rows of doc_id, text and source, with columns named like those that the operators make."""
    return spark.createDataFrame([(*r, "a", 1) for r in rows],
                                 "doc_id long, text string, source string, row string, hash int").coalesce(1)


def test_exact_duplicates_keep_one_row_each(spark):
    docs = documents(spark, [(3, "a  b", "s"), (1, "a\tb", "s"), (1, "a\tb", "s"), (2, None, "s"), (None, "", "s"), (4, "a b ", "s")])
    found = exact.exact_duplicates(docs, bucket_texts=1).select("row.doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (3, 1, 3, False), (1, 1, 3, True), (1, 1, 3, False), (2, 2, 2, True), (None, 2, 2, False), (4, 4, 1, True)], key=str)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [[rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(200)] for _ in range(8)]
    rows = [(0, None, "s"), (1, " \n", "s"), (2, "One two", "s"), (3, "one  TWO", "s")]
    for k in range(60):
        words = list(base[k % 8])
        words[rng.randrange(200)] = "changed"
        rows.append((100 - k, " ".join(words), "s"))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = {k: int(r.fingerprint, 16) for k, r in found.items()}
    low = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            low[a] = min(low[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: r.component_id for k, r in found.items()} == low
    assert prints[0] == prints[1] == 0 and prints[2] == prints[3]


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 30 and abs(found["b"] - 170 * 2 / 3) < 1e-6 and abs(found[None] - 170 / 3) < 1e-6


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(k, "w " * (k % 7), f"s{k % 4}" if k % 4 else None) for k in range(800)]
    docs = documents(spark, rows)
    first, again = (sorted((r.row.doc_id, r.copies, r.size, r.target, r.row.source or "") for r in mixing.mix(docs).collect())
                    for _ in range(2))
    assert first == again
    for source in {r[4] for r in first}:
        own = [r for r in first if r[4] == source]
        assert abs(sum(r[1] * r[2] for r in own) - own[0][3]) <= 3
    assert mixing.mixed(docs).count() == sum(r[1] for r in first)


def test_large_documents_do_not_keep_a_source_from_its_target(spark):
    rng = random.Random(9)
    rows = [(k, "w " * n, source) for k, (source, n) in enumerate(
        [("a", rng.choice([3, 5, 8, 900])) for _ in range(300)] + [("b", n) for n in (4000, 2500, 700, *[40] * 60)] +
        [(None, 5000), (None, 3), ("d", 20), ("e", 0)] + [("c", 30) for _ in range(900)])]
    found = mixing.mix(documents(spark, [*rows, (None, None, None)])).collect()
    assert len(found) == len(rows) + 1 and all(0 <= r.copies <= 3 for r in found)
    for source in ("a", "b", "c"):
        own = [r for r in found if r.row.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 0.011 * own[0].target


def test_secrets_widely_copied_keys_are_examples(spark):
    key = "Zx9" + "k3J_" * 6  # made-up credentials
    rows = [(k, f"é key {key} end", f"owner{k}") for k in range(3)] + [
        (5, f"use {key[:-1]}Q now", "owner1"), (6, 'PASSWORD = "hunter22" token: abc', "x"), (7, None, None)]
    found = {r.row.doc_id: r for r in secrets.secret_digest(documents(spark, rows).select("doc_id", "text", "source")).collect()}
    assert found[0].spans == "" and found[5].spans == "key:4:31"
    assert (found[6].n_assign, found[6].spans) == (1, "assign:0:20") and found[7].spans == ""


def test_secrets_of_one_owner_are_live(spark):
    """Made-up passwords: one that three owners copied, one that a single owner uses in two documents."""
    rows = [(k, "password=changeme1", f"owner{k}") for k in range(3)] + [
        (k, "token: s3cr3tAbc, password=changeme1", "owner0") for k in (3, 4)]
    found = {r.row.doc_id: r for r in secrets.secret_digest(documents(spark, rows)).collect()}
    assert (found[1].spans, found[1].span_owners, found[1].n_live) == ("assign:0:18", "3", 0)
    assert (found[4].n_assign, found[4].span_owners, found[4].n_live) == (2, "1,3", 1)
    assert secrets.secret_digest(documents(spark, rows).limit(0)).count() == 0


def test_toxicity_learns_from_positives_and_unlabelled_text(spark):
    rng = random.Random(3)  # made-up words stand for insults
    words = [f"w{chr(97 + a)}{chr(97 + b)}" for a in range(12) for b in range(12)]
    rows = [(k, " ".join(rng.choices(words, k=30) + ["blarg"] * (k % 4 == 0)), "s") for k in range(1200)]
    docs = documents(spark, rows + [(None, None, None)])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 1200, 3)], "doc_id long, toxic int")
    found = toxicity.scores(docs, toxicity.train(docs, labels)).collect()
    assert len(found) == 1201
    right = sum((r.score >= 0.5) == (r.row.doc_id is not None and r.row.doc_id % 4 == 0) for r in found)
    assert right >= 1190


def test_archives_come_back_whole_and_in_order(spark):
    rows = [(k, f"http://www.{'ab'[k % 2]}.example.com/{k % 3}", datetime(2025, 1, 1, 0, 0, 59 - k), t) for k, t in enumerate(
        ["x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n", "é", "é", None, "", "x\r\n\r\n"])]
    captures = spark.createDataFrame(rows, "id long, url string, captured_at timestamp, payload string").repartition(3)
    archive = warc.write_archive(captures, Scratch(spark, "test").path())
    back = warc.read_archive(spark, archive)
    assert {r.id: (r.payload, r.refers_to) for r in back.collect()} == {
        0: (rows[0][3], None), 1: (None, 2), 2: ("é", None), 3: (None, 4), 4: ("", None), 5: ("x\r\n\r\n", None)}
    merged = [(r.url_key, r.captured_at) for r in warc.capture_histories(back).collect()]
    assert merged == sorted(merged) and len(merged) == 6


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for count in range(9):
        runs = [sorted((rng.randint(0, 9), k, n) for n in range(rng.randint(0, 6))) for k in range(count)]
        assert list(warc.LoserTree(runs)) == sorted(sum(runs, []))


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(300, 16)).round(2)
    data[50:80] = data[0]
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(300, None), (350, [0.0] * 16), (400, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.neighbours(vectors, vectors.vec_id % 50 == 0).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    for query in range(0, 300, 50):
        score = (unit @ unit[query]).round(12)
        score[query] = -2
        best = np.lexsort((np.arange(300), -score))[:5].tolist()
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best
    assert len(found) == 30


def test_each_column_of_neighbours_can_be_read_alone(spark):
    data = np.random.default_rng(5).normal(size=(120, 8))
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = neighbours.neighbours(vectors, vectors.vec_id % 50 == 0)
    assert found.count() == 15
    assert [found.select(c).count() for c in found.columns] == [15] * 4
    assert {r[0] for r in found.select("rank").collect()} == {1, 2, 3, 4, 5}


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    model = pieces.read_model()
    texts = [None, "", PROSE * 9, "a     b \n\n c" * 30, "日本語の長い文章は空白を含みません。" * 12, "ab" * 200]
    docs = documents(spark, [(k, t, "s") for k, t in enumerate(texts)]).select("doc_id", "text")
    found = pieces.encode(docs, model, chunk=70).select("row.*", "ids")
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert {r.doc_id: r.ids for r in found.collect()} == {k: whole.encode(t or "") for k, t in enumerate(texts)}
    assert {r.row.doc_id: r.text for r in pieces.decode(found, model).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_one_row_of_each_group_of_near_copies_stays_whatever_its_id(spark):
    other = "Quite different words about ships, harbours and the long way home across a winter sea."
    docs = documents(spark, [(None, PROSE, "a"), (None, PROSE, "b"), (7, other, "c"), (7, other, "d"), (None, other, "e")])
    found = sorted((r.doc_id or 0, r.text) for r in stages.drop_near_copies(spark, docs, "").collect())
    assert found == [(0, PROSE), (7, other)]


def test_all_siblings_count_for_the_share_of_like_elements():
    nodes = main_text.nodes_of("<div>" + "<p>a</p>" * 64 + "<h2>b</h2>" * 36 + "</div>")
    shares = {node.tag: row[-1] for node, row in zip(nodes, main_text.features(nodes))}
    assert shares["p"] == 0.64 and shares["h2"] == 0.36
    assert main_text.features(main_text.nodes_of(""))[0, -1] == 1


def test_main_text_of_pages_with_an_open_head_or_in_one_form(spark):
    article = f"<article><h1>Title</h1><p>{PROSE * 2}</article>"
    bodies = [f"<html><head><title>t</title></head><body>{article}</body></html>",
              f"<html><head><meta charset=utf-8><title>t</title><style>p {{}}</style><body>{article}</body></html>",
              f"<head><title>t</title>{article}",
              f"<html><head><title>t</title></head><body><form action=x><input type=hidden><select><option>one</select>{article}"
              "<button>Send</button></form></body></html>"]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, html string")
    found = {r.row.page_id: r.text for r in main_text.main_text(pages, main_text.train(pages)).collect()}
    assert found == dict.fromkeys(range(4), "Title\n" + " ".join((PROSE * 2).split()))


def test_main_text_leaves_out_what_stands_beside_the_article(spark):
    page = (f"<html><body><nav><a href=x>Home</a></nav><div class=ad>Buy {PROSE}</div><article><h1>A &amp; B</h1><p>{PROSE * 2}"
            f"<p>Two\n <b>bold</b>  words</p></article><footer>f</footer></body></html>")
    other = (f"<main><h1>T</h1><aside>Side {PROSE}</aside><p>{PROSE}</p><form>go</form><div class='comments'><p>Nice {PROSE}</p>"
             "</div></main>")
    pages = spark.createDataFrame([(k, page + " " * k) for k in range(20)] + [(20, other), (21, None), (22, "<p")],
                                  "page_id long, html string")
    found = {r.row.page_id: r.text for r in main_text.main_text(pages, main_text.train(pages)).collect()}
    assert found[0] == f"A & B\n{(PROSE * 2).strip()}\nTwo bold words"
    assert found[20] == f"T\n{PROSE.strip()}" and found[21] == ""


def test_rare_insults_are_learned_from_all_labelled_rows(spark):
    rng = random.Random(4)  # made-up words stand for insults; each marks one toxic text in a hundred
    words = [f"w{chr(97 + a)}{chr(97 + b)}" for a in range(12) for b in range(12)]
    insults = [f"zz{chr(97 + k % 26)}{chr(97 + k // 26)}q" for k in range(100)]
    rows = [(k, " ".join(rng.choices(words, k=20) + [insults[k // 4 % 100]] * (k % 4 == 0)), "s") for k in range(8000)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(8000)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = toxicity.scores(docs, toxicity.train(docs, labels, sample=2000)).collect()
    missed = sum((r.score >= 0.5) != (r.row.doc_id % 4 == 0) for r in found)
    assert missed <= 80
    assert toxicity.train(docs, labels.where("toxic = 0")) == ({}, -30.0)
    assert toxicity.train(docs.limit(0), labels) == ({}, -30.0)
