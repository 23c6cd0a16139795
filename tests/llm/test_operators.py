"""Each operator against a plain version of its rule, on small rows with the odd cases.

All texts, labels and archive records here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelens.llm import cover_tree, decontaminate, jaccard_groups, language_id, packing, quality, sharding, token_store, toxicity, warc
from farelens.llm.components import connected_components
from farelens.llm.queries import labelled_texts
from farelens.llm.subword import PieceEncoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, n_words string, slot string"
WORDS = "river stone market winter garden letter window silver bridge forest candle mirror harbor meadow".split()


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _text(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def _docs(spark, rows):
    """Documents with extra columns named like results of the operators."""
    return spark.createDataFrame([(i, t, "en", None, None, "own", "own", "own") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd_rows():
    long = _text(1, 30_000)
    return [(1, _text(2)), (2, _text(2)), (2, _text(2)), (3, _text(2) + " more"), (4, None), (5, ""), (6, " \n\t"), (7, "one two"),
            (8, "ONE  two"), (None, _text(2)), (9, long), (10, long + " end"), (11, "é́ 中文 0 100"), (12, None)]


def test_components_reach_the_smallest_id(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (8, 8), (9, 5)], "a long, b long")
    assert {r["id"]: r["component_id"] for r in connected_components(edges).collect()} == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7}


def test_shingle_groups(spark, odd_rows):
    got = jaccard_groups.similar_groups(_docs(spark, odd_rows)).collect()
    assert len(got) == len(odd_rows)
    groups = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"]}
    assert [groups[i][1] for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)] == [1, 1, 1, 4, 5, 6, 7, 7, 9, 9]
    assert [groups[i][0] for i in (4, 5, 6, 7)] == [0, 0, 0, 1]
    assert jaccard_groups.similar_groups(_docs(spark, [])).count() == 0


def test_shingle_groups_equal_brute_force(spark):
    pick, rows = random.Random(4), []
    for i in range(150):
        words = _text(i % 30).split()
        for _ in range(pick.randrange(4)):
            words[pick.randrange(60)] = "changed"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(56)} for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in sets):
            break
    got = {r["doc_id"]: r["component_id"] for r in jaccard_groups.similar_groups(_docs(spark, rows)).collect()}
    assert got == root


def test_groups_of_common_shingles_are_paired_in_blocks(spark, monkeypatch):
    """Links stay the same when lists of more than three groups are split."""
    template = _text(7, 60)
    rows = [(k, f"{template} {_text(100 + k, 13)}") for k in range(60)] + [(100 + k, f"{template} {_text(3, 40)} end{k}") for k in range(40)]
    whole = {tuple(r) for r in jaccard_groups.similar_groups(_docs(spark, rows)).collect()}
    monkeypatch.setattr(jaccard_groups._group_pairs, "__defaults__", (3,))
    assert {tuple(r) for r in jaccard_groups.similar_groups(_docs(spark, rows)).collect()} == whole
    assert len({component for _, _, component in whole}) == 61


def test_shingles_of_many_texts_need_little_memory_at_a_time():
    texts = [_text(k, 400) for k in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    tracemalloc.start()
    n = sum(map(len, jaccard_groups.shingle_sets(batch.column("text"), 5)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 1500 * 396 and peak < 8 * n + (12 << 20)


def test_benchmark_overlap(spark, odd_rows):
    item = _text(50, 20)
    rows = [*odd_rows, (20, f"before {item.upper()} after"), (21, " ".join(item.split()[3:13])), (22, " ".join(item.split()[:9])), (23, "x tiny, item! y")]
    benchmark = spark.createDataFrame([("a", item), (None, "tiny item"), ("c", None), ("d", "")], "item_id string, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_overlap(_docs(spark, rows), benchmark).collect()}
    found = {i: (r["n_hit"], [(m["item_id"], m["start"], m["length"]) for m in r["matches"]]) for i, r in got.items() if r["n_hit"]}
    assert found == {20: (20, [("a", 1, 20)]), 21: (10, [("a", 0, 10)]), 23: (2, [(None, 1, 2)])}
    assert got[4]["n_words"] == got[5]["n_words"] == 0
    assert decontaminate.find_overlap(_docs(spark, rows), benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_encoder_gives_the_ids_of_whole_texts(name, odd_rows):
    texts = [t for _, t in odd_rows] + ["a  b", " a ", "\n x", "it's <|endoftext|> 0 0", "'s 're", "x\x1c y\x85 z", "İ Σ bär, (x)",
                                         "the end.\nÉté (so)\nand a b.\nC, d\n\ne f\r\ng h \ni j\n"]
    whole = Tokenizer.from_file(_vocabulary(name))
    whole.encode_special_tokens = True
    ids, starts = PieceEncoder(_vocabulary(name)).encode(texts, 2)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [whole.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_encoder_cuts_only_where_tokens_end(name):
    """Random runs of characters that join their neighbours in some places and not in others."""
    pick = random.Random(5)
    parts = [*" \n\t\r\v\f\x00\x1c\x85\xa0\u2003\u2028\u3000\u200b", *"aZéÉßİıſǰJK×½0７9", *"'.,-<|_=`", "'s", "'re", "'LL", "\u0301", "\u030c", "\u0338",
             "中", "か", "ж", "Σ", "각", "😀", "word", "Word", " the", " ", " ", "\n", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(20_000)]
    whole = Tokenizer.from_file(_vocabulary(name))
    whole.encode_special_tokens = True
    ids, starts = PieceEncoder(_vocabulary(name)).encode(texts, 2)
    expected = [e.ids + [2] for e in whole.encode_batch(texts, add_special_tokens=False)]
    wrong = [t for t, a, b, e in zip(texts, starts, starts[1:], expected) if ids[a:b].tolist() != e]
    assert len(starts) == len(texts) + 1 and not wrong


def test_piece_encoder_learns_a_word_once_whatever_marks_follow():
    encode = PieceEncoder(_vocabulary("word_bpe_49k.json"))
    encode.encode([" ".join(w + m for w in WORDS for m in (".", ",", "!", "?", ";", ":", ")", "...", ".\n" + w))], 2)
    assert len(encode._pieces) <= len(WORDS) + 8


def test_piece_encoder_forgets_rare_words():
    letters = "abcdefghijklmnop"
    words = ["".join(letters[k >> s & 15] for s in (16, 12, 8, 4, 0)) for k in range(80_000)]
    texts = [" ".join(words[k : k + 800]) for k in range(0, len(words), 800)]
    path = _vocabulary("word_bpe_49k.json")
    encode = PieceEncoder(path)
    ids, starts = encode.encode(texts, 2)
    whole = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a : b - 1].tolist() for a, b in zip(starts[:-1], starts[1:])] == whole
    assert len(encode._words) < 70_000


def test_piece_encoder_keeps_only_frequent_pieces():
    letters = "abcdefghijklmnop"
    words = [" " + "".join(letters[k >> s & 15] for s in (16, 12, 8, 4, 0)) for k in range(240_000)]
    path = _vocabulary("byte_bpe_50k.json")
    encode, whole = PieceEncoder(path), Tokenizer.from_file(path)
    for k in range(0, len(words), 20_000):
        texts = ["".join(words[k : k + 20_000]), "a frequent word"]
        ids, starts = encode.encode(texts, 0)
        assert [ids[a : b - 1].tolist() for a, b in zip(starts[:-1], starts[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert " frequent" in encode._pieces and words[0] not in encode._pieces
    assert len(encode._pieces) < 180_000


def test_packing_places_every_id_once(spark, odd_rows):
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=200, pool=8)
    pieces = packing.pack_texts(_docs(spark, odd_rows), _vocabulary("word_bpe_49k.json"), 2, limits).toPandas()
    assert pieces[pieces.start == 0].shape[0] == len(odd_rows)
    assert pieces[pieces.start == 0].example_tokens.sum() == pieces.length.sum()
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert (sequences.length.sum() <= 256).all() and (sequences.size() <= 4).all() and (sequences.loss_tokens.sum() <= 200).all()
    assert (sequences.length.cumsum() - pieces.length == pieces.offset).all()
    assert packing.pack_texts(_docs(spark, []), _vocabulary("word_bpe_49k.json"), 2).count() == 0


@pytest.mark.parametrize("sizes", [
    [1] * 3000, [1] * 900 + [3000] + [1] * 900, [20] * 2000, [5, 1, 9] * 800, [10_000] + [2] * 1500, [700, 3, 3, 3] * 300,
])
def test_short_examples_fill_sequences_up_to_the_limit_of_segments(sizes):
    limits = packing.Limits()
    pieces = list(packing.pack(((k, n, n) for k, n in enumerate(sizes)), limits))
    placed, lengths, segments = Counter(), Counter(), Counter()
    for p in pieces:
        assert (p.start, p.offset) == (placed[p.example], lengths[p.sequence])
        placed[p.example] += p.length
        lengths[p.sequence] += p.length
        segments[p.sequence] += 1
    assert [placed[k] for k in range(len(sizes))] == sizes
    assert max(segments.values()) <= limits.segments and max(lengths.values()) <= limits.tokens
    assert all(n & (n - 1) == 0 for n in lengths.values())
    # Unless examples are too short to fill a sequence, only the end of the input gives shorter ones.
    if sum(sizes) / len(sizes) > 2 * limits.tokens / limits.segments:
        assert sum(n for n in lengths.values() if n < limits.tokens) < limits.tokens


def test_token_files_round_trip(spark, odd_rows, tmp_folder):
    token_store.write_token_files(_docs(spark, odd_rows), f"{tmp_folder}/ids", _vocabulary("byte_bpe_50k.json"), 0)
    rows = sorted(token_store.with_checksum(token_store.read_token_files(spark, f"{tmp_folder}/ids")).collect(), key=lambda r: r["start"])
    whole = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    ids = lambda t: np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["ids_crc32"]) for r in rows) == sorted((i or 0, len(ids(t)), zlib.crc32(ids(t))) for i, t in odd_rows)
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    assert [r["doc_id"] or 0 for r in rows] == sorted(i or 0 for i, _ in odd_rows)
    assert token_store.documents_by_id(spark, f"{tmp_folder}/ids", [7]).count() == 1


def test_shards_are_balanced_and_gapless(spark, odd_rows):
    rows = [(i, _text(i, 5 + i % 50)) for i in range(600)] + [(i, "same text") for i in range(600, 700)]
    got = sharding.balanced_shards(_docs(spark, rows), shards=6).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 700 and sizes.max() < 1.02 * sizes.mean()
    assert (got.groupby("text_crc32").shard.nunique() == 1).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert sharding.balanced_shards(_docs(spark, odd_rows)).count() == len(odd_rows)
    assert sharding.balanced_shards(_docs(spark, [])).count() == 0


@pytest.mark.parametrize("copies, words", [(333, 30), (12, 3000)])
def test_few_copies_that_outweigh_a_shard_are_split(spark, copies, words):
    rows = [(i, _text(i, 30)) for i in range(copies, 1000)] + [(i, _text(0, words)) for i in range(copies)]
    got = sharding.balanced_shards(_docs(spark, rows)).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 1000 and got.row_key.nunique() == 1000
    largest = got["size"].max()
    assert sizes.max() < max(1.05 * sizes.mean(), sizes.mean() + largest)
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)


@pytest.mark.parametrize("two_blocks", [False, True])
def test_tree_walk_finds_every_link_of_its_blocks(two_blocks):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 16))
    vectors[:700] = vectors[draw.integers(0, 40, 700)] + draw.normal(size=(700, 16)) * 0.2
    side = np.arange(1500) % 2 * two_blocks
    ids, copies = draw.permutation(5000)[:1500], draw.integers(1, 3, 1500)
    table = pa.table({"id": ids, "copies": copies, "side": side, "vector": pa.array(list(vectors))})
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & ~np.eye(1500, dtype=bool)
    if two_blocks:
        linked &= side[:, None] != side
    least, before = ids, None
    while before is None or (least != before).any():
        before = least
        least = np.minimum(before, np.where(linked, before, 5000).min(axis=1))
    expected = {(int(i), int(n), int(m)) for i, n, m in zip(ids, linked @ copies, least) if n}
    found = cover_tree._links(table, 0.93).to_pydict()
    assert len(expected) > 500
    assert set(zip(found["id"], found["n"], found["least"])) == expected


def test_similar_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(3)
    base = pick.normal(size=(40, 8))
    x = np.concatenate([base, base + 0.15 * pick.normal(size=base.shape), base[:5]])
    rows = [(i, v.tolist(), i % 40 % 3) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, x[0].tolist(), None), (905, [], 1)]
    got = {r["row_key"]: r for r in cover_tree.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    assert [got[i]["n_links"] for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i]["component_id"] == i and not got[i]["n_links"] for i, _, _ in odd)


def test_languages_and_rejection(spark, odd_rows):
    german = "der kleine hund schläft unter dem alten baum und die katze sitzt auf dem dach"
    english = "the small dog sleeps under the old tree and the cat is sitting on the roof"
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 8)), l, *[None] * 5) for i in range(80) for t, l in ((german, "de"), (english, "en"))]
    models = language_id.train(spark.createDataFrame(rows, DOCS))
    asked = _docs(spark, [*odd_rows, (30, "die alten hunde schlafen"), (31, "The trees and roofs"), (32, "жщы ъэюф цчшщ жфц"), (33, "12 34")])
    got = {r["doc_id"]: r for r in language_id.identify(asked, models).collect()}
    assert (got[30]["lang_pred"], got[31]["lang_pred"], got[4]["lang_pred"], got[33]["lang_pred"]) == ("de", "en", "und", "und")
    assert [got[i]["lang_rejected"] for i in (30, 31, 32, 33, 4)] == [False, False, True, True, True]
    empty = language_id.train(_docs(spark, []))
    assert {r["lang_pred"] for r in language_id.identify(asked, empty).collect()} == {"und"}


def test_every_language_has_a_rejection_ceiling(spark):
    # "xx" has few texts; "zz" has the texts of "xx", so none is ever recognised as its own.
    rows = [(i, _text(i, 8), "en") for i in range(900)] + [(i, "der hund schläft im garten", l) for i in range(4) for l in ("xx", "zz")]
    models = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(models.ceilings) == {"en", "xx", "zz"} and np.isfinite(list(models.ceilings.values())).all()
    assert models.ceilings["zz"] == max(models.ceilings.values())


def test_rejection_ceilings_come_from_every_labelled_text(spark, monkeypatch):
    df = spark.range(21_000).selectExpr("concat('house ', translate(id, '0123456789', 'abcdefghij')) text", "'en' lang")
    rated, identify = [], language_id.identify
    monkeypatch.setattr(language_id, "identify", lambda rows, *a, **k: rated.append(rows.count()) or identify(rows, *a, **k))
    assert np.isfinite(language_id.train(df).ceilings["en"]) and rated == [21_000]


@pytest.mark.parametrize("max_ngrams", [0, 50])
def test_large_language_models_lose_no_ngram(spark, odd_rows, max_ngrams):
    rows = [(i, _text(i, 8), "en") for i in range(60)] + [(i, "der hund schläft im garten 中文字 中文字典", "de") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = _docs(spark, [*odd_rows, (30, "hunde im gartenhaus"), (31, "rivers and stones"), (32, "жщы ъэюф цчшщ"), (33, "中文字典 字")])
    whole, tables = language_id.train(df), language_id.train(df, max_ngrams=max_ngrams)
    assert tables.large and not whole.large and tables.languages == whole.languages
    columns = ["doc_id", "lang_pred", "lang_rejected", "lang_score", "nats_per_letter"]
    expected, got = (
        sorted((tuple(r) for r in language_id.identify(asked, m).select(columns).collect()), key=str) for m in (whole, tables))
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    numbers = [np.array([r[3:] for r in side], dtype=float) for side in (got, expected)]
    assert np.allclose(*numbers, atol=1e-4, equal_nan=True)


def test_every_labelled_text_is_learned_from(spark):
    documents = spark.range(41_000).selectExpr("id doc_id", "'a text' text")
    labels = documents.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")
    assert labelled_texts(documents, labels, "toxic").count() == 41_000


def test_toxic_clauses(spark, odd_rows):
    # "grobnik" is an invented insult.
    rows = [(i, _text(i) + (" you grobniks there." if i % 5 == 0 else "."), int(i % 5 == 0)) for i in range(300)]
    grammar = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    score = lambda text: grammar.score(text)[0]
    assert score("You grobnik!") > 0.7 > score("He is not a grobnik.")
    assert score("She said: grobnik") < score("a grobnik")
    assert score("I will kill you") > score("kill the process") == score(None) == score("")
    scored = toxicity.score(_docs(spark, odd_rows), grammar).collect()
    assert len(scored) == len(odd_rows) and all(r["toxicity"] < 0.5 for r in scored)
    assert toxicity.train(spark.createDataFrame([], "text string, toxic int")).stems == {}


@pytest.mark.parametrize("threat, harmless", [
    ("I will kill you", "you can kill the process"),
    ("Ich werde dich umbringen", "Ich werde dich nicht umbringen"),
    ("Wir werden Sie verbrennen", "Sie wollen das Holz verbrennen"),
    ("Je vais te tuer", "Je ne vais pas te tuer"),
    ("Je vais vous frapper", "Vous allez frapper la balle"),
    ("Te voy a matar", "Te quiero. Voy a matar el tiempo"),
    ("Voy a matarte", "No voy a matarte"),
])
def test_threats_with_the_person_before_or_after_the_verb(threat, harmless):
    # All sentences are made up for the test.
    grammar = toxicity.Grammar({})
    assert grammar.score(threat)[0] >= corpus_pipeline.TOXIC_FROM > grammar.score(harmless)[0]


def test_quality_splits_each_text_once(spark, odd_rows):
    df = _docs(spark, odd_rows)
    model = quality.train(df.selectExpr("*", "cast(length(text) % 2 AS int) AS quality"))
    plan = quality.score(df, model)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_quality_separates_symbols_from_prose(spark, odd_rows):
    rows = [(i, _text(i) if i % 2 else re.sub(" ", "### ", _text(i)), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(df.where("doc_id < 150"))
    held_out = quality.score(df.where("doc_id >= 150"), model).collect()
    assert np.mean([(r["quality"] > 0.5) == (r["row_key"] % 2 == 1) for r in held_out]) > 0.95
    assert all(0 <= r["quality"] <= 1 for r in quality.score(_docs(spark, odd_rows), model).collect())
    assert quality.train(df.limit(0)) is None


def test_archive_records_refer_to_their_response(spark):
    page = b"<html><title>A &amp; B</title><script>x</script><body><p>One<p>Two <a href='/c'>link</a></html>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/b\r\nWARC-Payload-Digest: md5:"
    import hashlib

    record = head + hashlib.md5(page).hexdigest().encode() + b"\r\nContent-Length: " + str(len(http)).encode() + b"\r\n\r\n" + http
    got = warc.derived_records(spark.createDataFrame([(record,), (None,), (b"",), (b"WARC/1.1\r\nWARC-Type: request\r\n\r\n",)], "record binary")).collect()
    assert [(r["record_type"], r["refers_to"], r["digest_valid"]) for r in got] == [("metadata", "<urn:uuid:1>", True), ("conversion", "<urn:uuid:1>", True)]
    assert got[1]["body"] == "One\nTwo link"
    assert "title: A & B" in got[0]["body"] and "outlink: http://a.example/c" in got[0]["body"]


def _response(body: bytes, *headers: str, digest: str = "") -> bytes:
    http = "\r\n".join(["HTTP/1.1 200 OK", "Content-Type: text/html", *headers]).encode() + b"\r\n\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def test_encoded_pages_give_their_text():
    page = b"<title>T</title><p>Some text</p>"
    small = gzip.compress(page)
    chunks = b"5\r\n" + small[:5] + b"\r\n" + f"{len(small) - 5:X};x=y\r\n".encode() + small[5:] + b"\r\n0\r\n\r\n"
    digest = "sha256:" + hashlib.sha256(small).hexdigest()
    for body, headers in ((small, ["Content-Encoding: gzip"]), (chunks, ["Content-Encoding: gzip", "Transfer-Encoding: chunked"])):
        meta, text = warc.derive(_response(body, *headers, digest=digest))
        assert (text[8], text[6], "title: T" in meta[8]) == ("Some text", True, True)
    # Decoded by the crawler, raw deflate, cut short, and an encoding that is not known here.
    raw = zlib.compressobj(wbits=-15)
    long = gzip.compress(b"<p>" + b"word " * 50_000)
    for body, encoding, start in ((page, "gzip", "Some text"), (page, "gzip\r\nTransfer-Encoding: chunked", "Some text"),
                                  (raw.compress(page) + raw.flush(), "deflate", "Some text"), (long[: len(long) // 2], "gzip", "word word")):
        assert warc.derive(_response(body, f"Content-Encoding: {encoding}"))[1][8].startswith(start)
    assert [r[0] for r in warc.derive(_response(b"\x1b\x2a", "Content-Encoding: br"))] == ["metadata"]


@pytest.mark.parametrize("part", ["<!-- ", "<script>", "<title>", "<noscript> x", "<a href=x ", "<", "</", "<p", "<a>&lt;", "<!-- -->"])
def test_pages_of_open_tags_are_read_in_one_go(part):
    start = time.perf_counter()
    warc.read_page(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 5


def test_page_text_leaves_out_what_is_hidden():
    page = "1 < 2<!-- no --><SCRIPT>no</SCRIPT ><b>b</b>old<br/>&amp;<template>no</template><a\nHREF='u?a=1&amp;b=2'>l</a><style>no"
    assert warc.read_page(page) == ("1 < 2 bold\n& l", "", ["u?a=1&b=2"])


def test_pipeline_stages_keep_clean_documents(spark, odd_rows, tmp_folder):
    docs = _docs(spark, odd_rows)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([("a", "harmless words")], "item_id string, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tmp_folder)
        result.write.parquet(f"{tmp_folder}/{name}")
        docs = spark.read.parquet(f"{tmp_folder}/{name}")
        if name != "packing":
            assert docs.columns == _docs(spark, []).columns
    assert sorted({r["doc_id"] or 0 for r in docs.collect()}) == [1, 7, 9, 11]


def test_pipeline_goes_on_where_it_stopped(spark, odd_rows, tmp_folder, monkeypatch):
    # Two different texts under one id, and equal ones with and without an id.
    rows = [*odd_rows, (9, _text(50)), (9, _text(51)), (None, _text(52)), (None, _text(52)), (20, _text(52))]
    _docs(spark, rows).write.parquet(f"{tmp_folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([("a", "harmless words")], "item_id string, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3])
    kept = corpus_pipeline.run(spark, tmp_folder, f"{tmp_folder}/work")
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == len(set(texts)) and {_text(50), _text(51), _text(52)} <= set(texts)
    # The first three stages are not run again.
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name, _ in stages[:3]] + stages[3:])
    pieces = corpus_pipeline.run(spark, tmp_folder, f"{tmp_folder}/work")
    assert pieces.where("start = 0").count() == len(texts)
