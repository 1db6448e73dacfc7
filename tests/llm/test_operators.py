"""The corpus operators against brute force, round trips and held-out rows, with odd rows among the inputs."""

from __future__ import annotations

import hashlib
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casualty.llm import credentials, language, mixing, nearest, packing, pii, similar_vectors, simhash, toxicity, warc
from casualty.llm.components import connected_components
from casualty.sources.tables import materialize

DOCUMENTS = "doc_id long, text string, lang string, source string, spans string, score string"
# Invented texts, credentials and personal data; the last columns clash with names that operators add.
ROWS = [
    (1, "one two three four five six", "en", "a", "x", "y"),
    (2, "One two  three four\tfive six", "en", "a", None, None),
    (3, None, None, None, None, None),
    (4, "", "en", "b", None, None),
    (None, "call +1 (743) 555-3824 or 743 555 3824", "en", "b", None, None),
    (6, "word " * 5000, "en", "c", None, None),
    (6, "word " * 5000, "en", "c", None, None),
    (7, "mail é.ann.19@mail5.example.com from 10.0.0.256, 10.0.0.25 token = 24be64439e3e49cf46b2d7c90f3602a3", "fr", "a", None, None),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 300)] + [(1000, n) for n in range(1001, 1200)] + [(5000, 5000)]
    found = {r.node: r.parent for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    assert found == {n: 0 for n in range(1, 301)} | {n: 1000 for n in range(1001, 1200)}


def test_mix_meets_targets_and_repeats_whole_documents(spark, documents, empty):
    rows = [(i, "w " * (1 + i % 90), None, f"s{i % 4}" if i % 5 else None, None, None) for i in range(2000)]
    many = materialize(mixing.measure(spark.createDataFrame(rows, DOCUMENTS)), "test-mix")
    by_source = mixing.mix_sources(many).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert len(by_source) == 5
    assert all(abs(r.taken - r.target) <= 0.01 * r.target and r.target <= 2 * r.size for r in by_source)
    assert abs(sum(r.target for r in by_source) - 1.5 * sum(r.size for r in by_source)) < 1
    mixed = mixing.mix_sources(mixing.measure(documents))
    assert {r.size for r in mixed.where("doc_id in (3, 4)").collect()} == {0}
    assert mixing.repeat_documents(mixed).columns == documents.columns
    assert mixing.mix_sources(mixing.measure(empty)).count() == 0


def test_simhash_links_exactly_the_near_fingerprints(spark, documents, empty):
    rng = np.random.default_rng(1)
    seeds = rng.integers(-(2**63), 2**63 - 1, 40)
    flips = [rng.choice(64, k, replace=False).astype(np.uint64) for _ in seeds for k in (0, 1, 3, 3, 4, 6, 7)]
    flips += [np.array([*low, 63], np.uint64) for _ in seeds for low in ([], [0], [5, 62], [1, 2, 3])]  # the sign bit, alone and with others
    each = len(flips) // len(seeds)
    masks = np.array([np.bitwise_or.reduce(np.uint64(1) << f) if len(f) else 0 for f in flips], np.uint64).view(np.int64)
    prints = (np.repeat(seeds, each) ^ masks).tolist()
    rows = spark.createDataFrame([(i, f) for i, f in enumerate(prints)], "doc_id long, fingerprint long")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(rows).collect()}
    near = np.array([[((a ^ b) & (2**64 - 1)).bit_count() <= 3 for b in prints] for a in prints])
    label = np.arange(len(prints))
    while not np.array_equal(label, low := np.array([label[n].min() for n in near])):
        label = low
    assert [found[i] for i in range(len(prints))] == label.tolist()
    marked = simhash.near_duplicates(materialize(simhash.fingerprints(documents), "test-simhash")).collect()
    assert len(marked) == len(ROWS)
    assert {r.component_id for r in marked if r.doc_id in (1, 2)} == {1}
    assert {(r.fingerprint, r.component_id) for r in marked if r.doc_id in (3, 4)} == {(0, 3)}
    assert simhash.near_duplicates(simhash.fingerprints(empty)).count() == 0


def test_packed_ids_are_those_of_the_tokenizer_and_lie_gapless(documents, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path).collect()
    texts = [r[1] or "" for r in ROWS if r[0] in (1, 2, 7)]
    for doc, text in zip((1, 2, 7), texts, strict=True):
        (piece,) = [r for r in rows if r.doc_id == doc]
        assert np.frombuffer(piece.ids, "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]
    long = [r for r in rows if r.doc_id == 6]
    assert sum(r.length for r in long) == 2 * (len(plain.encode("word " * 5000, add_special_tokens=False).ids) + 1)
    assert all(r.length == 1024 or r.piece == 0 for r in long)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("together", [1, 1000])
def test_packing_fills_gaps_across_tasks(spark, monkeypatch, together):
    # sorted by length, so that no task has both long and short pieces
    monkeypatch.setattr(packing, "RANKED_TASKS", together)
    texts = [(i, " ".join(["word"] * (699 if i < 100 else 299))) for i in range(200)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), path).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == [(i, 700 if i < 100 else 300) for i in range(200)]
    assert sorted((r.sequence_id, r.offset) for r in rows) == [(s, at) for s in range(100) for at in (0, 700)]


def test_chunked_tokenizer_equals_the_plain_one():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, chunked = Tokenizer.from_file(path), packing.ChunkedTokenizer(path)
    for text in ("a  b", " a", "a b ", "x \n y\n\n z <|endoftext|> q", "a\x1c b", "it's  's", "é​ ​z", "A.\nB, c!? 12ab", "   ", "\n", "ab.\ncd"):
        assert np.frombuffer(chunked.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packing_is_close_to_the_bound():
    lengths = np.clip(np.random.default_rng(0).lognormal(5.5, 1, 20_000).astype(int), 1, 1024)
    sequence, offset = packing.place_pieces(lengths)
    assert sequence.max() + 1 <= 1.01 * np.ceil(lengths.sum() / 1024)
    assert (offset + lengths).max() <= 1024


def test_personal_data_adds_later_mentions(documents, empty):
    model = pii.fit_field(documents)
    rows = {r.doc_id: r for r in pii.find_personal_data(documents, model).collect()}
    assert [(s.kind, s.base) for s in rows[None].spans] == [("phone", True), ("phone", False)]
    assert [(s.kind, s.start) for s in rows[7].spans if s.base] == [("email", 6), ("ip", 49)]
    assert rows[3].spans == rows[4].spans == []
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(documents, model).collect()}
    assert masked[None] == "call [phone] or [phone]" and masked[3] is None
    assert pii.find_personal_data(empty, pii.fit_field(empty)).count() == 0


def test_plain_numbers_do_not_hide_later_mentions(spark, documents):
    # invented numbers: thousands of plain ones, alone, repeated and beside a phone number
    rows = [(i, f"order {3000000000 + 7919 * i}, again {3000000000 + 7919 * i}, +1 (212) 555-{i:04d} or {8000000000 + 104729 * i}") for i in range(4000)]
    many = spark.createDataFrame(rows, "doc_id long, text string")
    model = pii.fit_field(many.unionAll(documents.where("doc_id IS NULL").selectExpr("-1L", "text")))
    masked = [r.text for r in pii.mask_personal_data(documents.where("doc_id IS NULL"), model).collect()]
    assert masked == ["call [phone] or [phone]"]
    assert all(len(pii.find_spans(text, model)) == 1 for _, text in rows[:50])


def test_name_parts_without_digits_are_mentions_unless_ordinary_words(spark):
    # invented people and addresses
    texts = ["ask jane.doe@example.com, as jane.doe knows", "ask hopper@example.com, as hopper knows", "our support: support@example.com"]
    rows = spark.createDataFrame([*enumerate(texts), *((i, "we support all") for i in range(3, 9))], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(rows, pii.fit_field(rows)).collect()}
    assert [masked[i] for i in range(3)] == ["ask [email], as [email] knows"] * 2 + ["our support: [email]"]


def test_every_document_tells_which_words_are_ordinary(spark):
    # 25,000 documents: 20 words stand in 25 of them, just enough, and 20 others in 24
    texts = spark.range(25_000).selectExpr("id AS doc_id", "concat(if(id < 500, 'enough', ''), if(id >= 500 AND id < 980, 'scarce', ''), if(id < 980, char(97 + id % 20), '')) AS text")
    assert pii.fit_field(texts).ordinary == {f"enough{chr(97 + i)}" for i in range(20)}


def test_languages_of_held_out_documents(spark, data_dir, documents, empty):
    texts = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit_languages(texts.where(~held))
    rows = language.predict_mixture(texts.where(held), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.9 * len(rows)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_mixture(documents, model).collect()}
    assert odd[3] == odd[4] == ("und", 0.0)
    assert language.predict_mixture(documents, language.fit_languages(empty)).where("lang_pred <> 'und'").count() == 0


def test_a_second_language_is_found_among_many():
    # invented languages, each of its own letters and some that all share
    rng = np.random.default_rng(5)
    words = [["".join(rng.choice([*"aeiou", *"bcdfghjklmnpqrstvwxyz"[k : k + 6]], 5)) for _ in range(200)] for k in range(12)]
    counts = np.zeros((12, language.BUCKETS))
    for k, own in enumerate(words):
        found, n = language.trigrams(" ".join(own))
        counts[k, found] = n
    model = language.Languages([f"l{k}" for k in range(12)], counts)
    assert set(model.mixture(" ".join(words[0][:40] + words[9][:5]))) == {"l0", "l9"}
    assert model.mixture(" ".join(words[3][:40])) == {"l3": 1.0}


def test_toxicity_learns_from_positive_and_unlabelled_text(spark, documents, empty):
    # invented insults among filler words; half of the toxic documents carry no label
    rng = np.random.default_rng(2)
    filler = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    rows = [(i, " ".join([*rng.choice(filler, 60), *(["grumbler", "scoundrel"] if i % 8 == 0 else [])])) for i in range(1600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(800)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(texts.where("doc_id >= 800"), toxicity.fit_toxicity(texts.where("doc_id < 1200"), labels)).collect()
    right = [(r.score >= 0.3) == (r.doc_id % 8 == 0) for r in scored]
    assert np.mean(right) > 0.97
    untaught = toxicity.fit_toxicity(empty, labels.limit(0))
    assert all(r.score < 0.01 for r in toxicity.score_toxicity(documents, untaught).collect())


def test_archives_read_back_what_was_written(spark):
    page = "<p>é</p>" * 20
    rows = [(1, "http://x/ a\r\nb", page), (2, None, page), (3, "http://x/c", None), (4, "u", "short"), (5, "u", "short"), (None, "u", page)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    read = {r.id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in read.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("revisit", 1)
    }
    for i, _, html in rows:
        data = (html or "").encode()
        assert (read[i].payload_bytes, read[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert read[i].payload is None if read[i].record_type == "revisit" else bytes(read[i].payload) == data
    assert warc.read_records(index.where("id = 4")).count() == 1
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_secrets_tell_shared_from_owned(spark, documents, empty):
    # made-up credentials: one in many documents of two owners, one of a single owner
    shared, own = "ghp_" + "Ab3dE5gH7j" * 3, "ghp_" + "Zy9xW7vU5t" * 3
    texts = [(1, f"é {shared} password: short token=secret=value123", "a"), (2, f"{shared} {own}", "b"), (3, None, None), (4, f"secret: token: abcdef {'0a' * 12}", "a")]
    texts += [(i, shared, "ab"[i % 2]) for i in range(10, 20)]
    rows = {r.doc_id: r.spans for r in credentials.find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[1]] == [("assign", 53, 74)]
    assert [(s.kind, s.start, s.live, s.owners) for s in rows[2]] == [("issued", 35, True, 1)]
    assert rows[3] == [] and [(s.kind, s.start, s.end) for s in rows[4]] == [("hex", 22, 46)]
    assert credentials.find_secrets(documents).count() == len(ROWS) and credentials.find_secrets(empty).count() == 0


def test_secrets_are_judged_by_repositories_and_owners(spark):
    # made-up credentials, by the owners of the documents that hold them
    held = {"ghp_" + "Ab3dE5gH7j" * 3: "abc", "ghp_" + "Zy9xW7vU5t" * 3: "a" * 40, "ghp_" + "Qm4nB6vC8x" * 3: "abcd"}
    texts = [(n, value, owner) for n, (value, owner) in enumerate((v, o) for v, owners in held.items() for o in owners)]
    rows = credentials.find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in rows if r.spans} == {0, 1, 2}
    assert all((s.live, s.repositories, s.owners) == (True, 3, 3) for r in rows for s in r.spans)


def test_private_key_blocks_are_found(spark):
    # made-up bodies, not keys
    body = "\n".join(["MIIEvQ7bk3Zr+Tq9/" * 3] * 30)
    blocks = [f"-----BEGIN {k}PRIVATE KEY-----\n{body}{k}\n-----END {k}PRIVATE KEY-----" for k in ("", "RSA ", "OPENSSH ")]
    texts = [(i, f"é {b} end") for i, b in enumerate(blocks)] + [(3, f"-----BEGIN PUBLIC KEY-----\n{body}\n-----END PUBLIC KEY-----")]
    rows = {r.doc_id: r.spans for r in credentials.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), owner="doc_id").collect()}
    assert [[(s.kind, s.start, s.end, s.live) for s in rows[i]] for i in range(3)] == [[("key", 2, 2 + len(b), True)] for b in blocks]
    assert rows[3] == []


def test_long_credentials_and_headers_without_end(spark):
    # made-up credentials
    word, user = "Ab3dE5gH7j" * 12, "u" * 100
    block = f"-----BEGIN PRIVATE KEY-----\nProc-Type: 4\n{'Zy9xW7vU5tQ' * 5000}\n-----END PRIVATE KEY-----"
    headers = "-----BEGIN RSA PRIVATE KEY-----\n" * 20_000
    texts = [(1, f"see db://{user}:{word}@host"), (2, f"{headers}{block} {block}x"), (3, headers + "é" * 100)]
    rows = {r.doc_id: r.spans for r in credentials.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), owner="doc_id").collect()}
    assert [(s.kind, s.start, s.end) for s in rows[1]] == [("url", 6, 6 + 3 + 100 + 1 + 120 + 1)]
    assert [(s.kind, s.start, s.end) for s in rows[2]] == [("key", len(headers), len(headers + block)), ("key", len(headers + block) + 1, len(headers + block) * 2 - len(headers) + 1)]
    assert rows[3] == []


def test_name_parts_are_found_in_one_pass():
    import re

    rng = np.random.default_rng(4)
    for _ in range(300):
        names = {"".join(rng.choice([*"ab.%+-1"], 5)) for _ in range(6)}
        text = " ".join("".join(rng.choice([*names, "a", ".", "%", "é", "@", "_"], 3)) for _ in range(20))
        plain = [m.span() for n in names for m in re.finditer(rf"(?<![\w.@-]){re.escape(n)}(?![\w@-])", text)]
        assert sorted(pii.mentions(text, names)) == sorted(plain)


def test_toxicity_takes_one_document_for_each_key(spark, monkeypatch):
    # invented texts; a third of all rows share one key
    rows = [(i if i % 3 else 1, f"word{chr(97 + i % 20)} grumbler {'filler ' * (i % 5)}") for i in range(900)]
    seen = {}
    monkeypatch.setattr(toxicity, "train", lambda toxic, other, prior: seen.update(toxic=toxic, other=other))
    texts, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, 1), (2, 1), (4, 0), (4, 0)], "doc_id long, toxic int")
    toxicity.fit_toxicity(texts, labels, most_unlabelled=100, most_words=3)
    assert len(seen["toxic"]) == 2 and len(seen["other"]) == 100
    assert len({w for d in seen["toxic"] + seen["other"] for w in d.tolist()}) <= 3


VECTORS = "vec_id long, embedding array<float>, label int"


def _vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    points = np.concatenate([centres[i % 60] + rng.normal(size=24) * (0.05 if i % 3 else 1) for i in range(900)]).reshape(-1, 24).astype(np.float32)
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [1.0] * 3, 1), (904, points[0].tolist(), None), (905, points[1].tolist(), 1)]
    return points, spark.createDataFrame([*((i, p.tolist(), i % 2) for i, p in enumerate(points)), *odd], VECTORS)


def test_nearest_vectors_against_brute_force(spark):
    points, rows = _vectors(spark)
    found = nearest.nearest_vectors(rows, F.col("vec_id") % 20 == 0, k=10, shard=200).collect()
    exact = np.concatenate([points, points[:2]]).astype(float)
    ids = np.array([*range(900), 904, 905])
    hits = total = 0
    for query in range(0, 900, 20):
        score = exact @ exact[query]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        hits += len({ids[i] for i in best} & {r.vec_id for r in own})
        total += 10
    assert hits >= 0.95 * total
    assert nearest.nearest_vectors(rows.limit(0), F.lit(True)).count() == 0
    short = spark.createDataFrame([(1000 + i, [float(i), 1.0], 1) for i in range(1, 4)], VECTORS)
    few = nearest.nearest_vectors(rows.unionAll(short), F.col("vec_id") == 1002, k=10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in few] == [(1003, 7.0), (1001, 3.0)]


def test_a_search_never_holds_the_vectors_of_all_beams():
    points = np.random.default_rng(5).normal(size=(4_000, 64)).astype(np.float32)
    shard = nearest.Shard(pa.table({"id": np.arange(4_000), "vector": pa.array(points.tolist(), pa.list_(pa.float32()))}), 20, 512, 0.95)
    queries = points[:256].astype(float)
    tracemalloc.start()
    own, near, score = shard.nearest(np.arange(256), queries, 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(own) == 256 * 20 and (own != near).all() and np.allclose(score, (queries[own] * points[near]).sum(1))
    assert peak < 256 * 512 * 64 * 8


def test_a_graph_without_its_links_is_not_trusted():
    from casualty.llm.hnsw import Graph

    units = similar_vectors._unit(np.random.default_rng(3).normal(size=(600, 16)))
    graph = Graph(units)
    assert similar_vectors.probe_recall(graph, units, 0.93, 16) >= 0.99
    graph.layers = [np.full_like(links, -1) for links in graph.layers]
    assert similar_vectors.probe_recall(graph, units, 0.93, 16) < 0.5
    q, near = (np.concatenate(x) for x in zip(*similar_vectors.find_links(graph, units, units, 0.93), strict=True))
    assert set(zip(q.tolist(), near.tolist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(units @ units.T >= 0.93)), strict=True))


def test_a_large_shard_finds_what_brute_force_finds():
    from casualty.llm.hnsw import BATCH, Graph

    rng = np.random.default_rng(8)
    # several batches of insertions, with a third of all vectors alike and some of far greater length
    inner = rng.normal(size=(3 * BATCH, 8))
    inner[::3] = inner[0] + rng.normal(size=(BATCH, 8)) * 1e-3
    points = np.tanh(inner @ rng.normal(size=(8, 32))) * rng.choice([1, 1, 1, 3], len(inner))[:, None]
    graph = Graph(points)
    width = nearest.audited_width(graph, points, 10, 20, 0.95)
    queries = points[1::40]
    found, product = graph.search(queries, width)
    exact = queries @ points.T
    assert np.allclose(np.take_along_axis(exact, found, 1), product, rtol=1e-4, atol=1e-4)
    assert all(len(set(f.tolist())) == width for f in found)
    assert (product[:, :10] >= np.sort(exact, axis=1)[:, :-11:-1] - 1e-4).mean() >= 0.9


def test_every_member_of_a_large_group_of_near_copies_is_found():
    from casualty.llm.hnsw import Graph

    rng = np.random.default_rng(5)
    points = rng.normal(size=(5_000, 64))
    # all are nearer to the first one than to each other
    points[5::5] = points[0] + rng.normal(size=(999, 64)) / 10
    points /= np.linalg.norm(points, axis=1)[:, None]
    found, _ = Graph(points).search(points[::5], 192)
    assert (found == np.arange(0, 5_000, 5)[:, None]).any(axis=1).mean() > 0.99


def test_linked_vectors_against_brute_force(spark):
    points, rows = _vectors(spark)
    found = {r.vec_id: r for r in similar_vectors.link_vectors(rows, shard=200).collect()}
    exact = np.concatenate([points, points[1:2]]).astype(float)
    exact /= np.linalg.norm(exact, axis=1)[:, None]
    ids, labels = [*range(900), 905], np.array([*(i % 2 for i in range(900)), 1])
    near = (exact @ exact.T >= 0.93) & (labels[:, None] == labels[None])
    label = np.arange(len(ids))
    while not np.array_equal(label, low := np.array([label[n].min() for n in near])):
        label = low
    assert [found[i].n_links for i in ids] == (near.sum(1) - 1).tolist()
    assert [found[i].component_id for i in ids] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))
