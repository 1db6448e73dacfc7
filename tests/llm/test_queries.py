"""The ready-made corpus jobs and the pipeline, against plain Python over a folder of odd rows (nulls, repeats)."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from casualty.llm import queries
from casualty.sources.tables import new_run_folder

SPACE = r"\x20\x09-\x0D"


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r for r in queries.table(spark, folder, "documents").collect()}


def _held_out(doc_id) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def _digest(found) -> str:
    """Of (kind number, kind, start, end), by start and kind."""
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for _, k, a, b in sorted(found, key=lambda s: (s[2], s[0]))).encode()).hexdigest()


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def _search(patterns: dict, text: str | None) -> list:
    return [(n, kind, *m.span()) for n, (kind, (pattern, fits)) in enumerate(patterns.items()) for m in re.finditer(pattern, text or "") if fits(m)]


def test_personal_data(spark, folder, documents):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    rows = queries.find_personal_data(spark, folder).collect()
    assert len(rows) == len(documents) and sum(r.n_email for r in rows) > 0
    for r in rows:
        found = _search(patterns, documents[r.doc_id].text)
        assert r.base_sha256 == _digest(found)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == i for s in found) for i in range(4)]
        assert {f"{k}:{a}:{b}" for _, k, a, b in found} <= set(r.spans.split(","))


def test_secrets(spark, folder, documents):
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    rows = queries.find_secrets(spark, folder).collect()
    assert len(rows) == len(documents) and sum(r.n_hex for r in rows) > 0
    for r in rows:
        found = _search(patterns, documents[r.doc_id].text)
        assert r.base_sha256 == _digest(found)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == i for s in found) for i in range(3)]


def test_languages_and_toxicity(spark, folder, documents):
    languages = queries.predict_languages(spark, folder).collect()
    right = [r.lang_pred == documents[r.doc_id].lang for r in languages if r.held_out and documents[r.doc_id].lang and r.lang_pred != "und"]
    assert np.mean(right) > 0.9
    toxic = {r.doc_id: r.toxic for r in queries.table(spark, folder, "labels").collect()}
    scores = queries.score_toxicity(spark, folder).collect()
    for rows in (languages, scores):
        assert len(rows) == len(documents)
        assert all(r.held_out == _held_out(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.3) for r in scores)
    assert np.mean([r.predicted == toxic[r.doc_id] for r in scores if toxic.get(r.doc_id) is not None]) > 0.9


def test_mixed_sizes(spark, folder, documents):
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in queries.mix_sources(spark, folder).collect():
        source = documents[r.doc_id].source
        assert r["size"] == len(re.findall(f"[^{SPACE}]+", documents[r.doc_id].text or "")) and r.taken <= 2 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r.taken
        targets[source] = r.target, r.source_size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = dict(zip(order, [5, 2, 1] * len(order), strict=False))
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(200):  # the level at which the capped targets use up the budget
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], weights[s] * level) for s in sizes) < 1.5 * sum(sizes.values()) else (low, level)
    for source, (target, size) in targets.items():
        assert size == sizes[source] and target == pytest.approx(min(2 * size, weights[source] * low), rel=1e-6)
        assert abs(taken[source] - target) <= 0.03 * target


def test_fingerprints(spark, folder, documents):
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert len(rows) == len(documents)
    for r in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), documents[r.doc_id].text or "")
        words = re.findall(f"[^{SPACE}]+", lower)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        bits = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
        assert r.fingerprint == f"{bits:016x}"


@pytest.mark.parametrize("job,end,capacity", [(queries.pack_documents, 2, 1024), (queries.concatenate_documents, 1, 2048)])
def test_packed_documents(spark, folder, documents, job, end, capacity):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in job(spark, folder).collect():
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(documents)
    for doc_id, own in pieces.items():
        ids, at = np.array([*plain.encode(documents[doc_id].text or "", add_special_tokens=False).ids, end], "<u4"), 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in filled.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_vectors(spark, folder):
    table = queries.table(spark, folder, "embeddings").collect()
    usable = {r.vec_id: np.array(r.embedding, float) for r in table if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    ids, matrix = np.array(list(usable)), np.array(list(usable.values()))
    found, hits = defaultdict(dict), 0
    for r in queries.nearest_vectors(spark, folder).collect():
        assert r.score == pytest.approx(usable[r.query_id] @ usable[r.vec_id], rel=1e-12)
        found[r.query_id][r.rank] = r.vec_id
    assert set(found) == {i for i in usable if i % 20 == 0}
    for query, own in found.items():
        score = matrix @ usable[query]
        nearest = [i for i in ids[np.lexsort((ids, -score))].tolist() if i != query][:20]
        hits += len(set(nearest) & set(own.values()))
        assert sorted(own) == list(range(1, 21))
    assert hits >= 0.95 * 20 * len(found)
    linked = queries.duplicate_vectors(spark, folder).collect()
    assert len(linked) == len(table) and all(r.kept == (r.vec_id == r.component_id) for r in linked)


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in queries.table(spark, folder, "pages").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    rows = queries.archive_pages(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        data = pages[r.page_id]
        revisits = first[data] if len(data) >= 100 and first[data] != r.page_id else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), hashlib.sha256(data).hexdigest(), revisits)
        assert r.record_type == ("response" if revisits is None else "revisit")


def test_pipeline_over_odd_documents(spark):
    # invented texts: an insult marks the toxic ones
    filler = [" ".join(f"w{(i * k) % 97}" for k in range(1, 60)) for i in range(1, 400)]
    rows = [(i, f"{text} {'scoundrel grumbler' if i % 9 == 0 else 'fine'}", "en", "ab"[i % 2], len(text)) for i, text in enumerate(filler)]
    rows += [(1000, filler[4] + " fine", "en", "a", 1), (None, "reach +1 (743) 555-3824 or 743 555 3824", None, None, None), (1001, None, None, "a", None), (1002, "", "en", None, 0)]
    rows += [rows[10]] * 3 + [(1003, "long " * 30_000, "en", "b", 150_000)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = new_run_folder(spark, "test-corpus")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 9 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        if name != "pack":
            assert docs.columns == before.columns, name
        left = {r.doc_id for r in docs.collect()}
        if name == "toxicity":
            assert {i for i in left if i is not None and i < 399} == {i for i in range(399) if i % 9}
        if name == "near_copies":
            assert 1000 not in left and {None, 4, 10, 1001, 1003} <= left and docs.count() == len(left)
        if name == "personal_data":
            assert docs.where("doc_id IS NULL").first().text == "reach [phone] or [phone]"
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns == docs.columns and packed.count() == docs.count()
    empty = new_run_folder(spark, "test-corpus")
    spark.createDataFrame([], schema).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{empty}/labels.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_masking_learns_ordinary_words_from_all_documents(spark):
    # invented addresses, whose name parts are words that 25 of 25,000 documents use, just enough to be ordinary
    texts = spark.range(25_000).selectExpr("id AS doc_id", "if(id < 500, concat('enough', char(97 + id % 20)), if(id < 520, replace('ask NAME@a.example.com or NAME', 'NAME', concat('enough', char(97 + id % 20))), '')) AS text")
    masked = corpus_pipeline.mask_personal_data(spark, texts, "").where("doc_id >= 500 AND doc_id < 520").collect()
    assert sorted(r.text for r in masked) == [f"ask [email] or enough{chr(97 + i)}" for i in range(20)]
