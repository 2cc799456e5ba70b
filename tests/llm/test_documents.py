"""Document operators against brute-force versions, on texts made up here."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import encode, mix_by_source
from marketlens.llm.arrays import mix
from marketlens.llm.fm_index import remove_repeated_words
from marketlens.llm.license_scan import scan_licenses
from marketlens.llm.near_duplicates import near_duplicates, signatures
from marketlens.llm.near_vectors import audit_recall, compare_groups, keep_best, near_vectors, neighbour_graph
from marketlens.llm.passages import Units, anchors_by_shard
from marketlens.llm.quality_rules import judge_quality
from marketlens.llm.source_mixing import mix_sources, schedule, tempered_weights
from marketlens.llm.subword_dropout import Subwords, decode_subwords, encode_subwords
from marketlens.llm.suffix_levels import remove_repeated_bytes
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.token_files import pack, read_token_files, unpack, write_token_files
from marketlens.operators.components import connected_components
from marketlens.session import new_run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KIND = "doc_id long, text string, source string, kept string, spans string"


def read(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéü", k=rng.randint(2, 8))) for _ in range(900)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    shared = prose(70)
    rows = [prose(rng.randint(1, 160)) for _ in range(60)]
    rows += [rows[3], rows[3], rows[7] + " end", f"{prose(30)}\n{shared} {prose(20)}", f"{shared}  {prose(9)}", prose(6000)]
    rows += ["", " \n\t ", None, "one", "two words", "Under the MIT License. under the mit license", "CC BY-NC 4.0", "a\x00b don't  stop<|endoftext|> x▁y"]
    rows += ["same five words again here " * 9, "line\nline\n\nline #|%"]
    return [*enumerate(rows), (None, rows[3]), (None, None), (3, rows[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns whose names clash with those of results.
    return spark.createDataFrame([(i, t, "s", "x", "y") for i, t in texts], KIND).repartition(3).cache()


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        grams = {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
        if i is not None:
            sets[i] = grams
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = near_duplicates(docs, width=3, percent=85).collect()
    assert len(found) == len(texts)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), root[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_signatures_agree_as_often_as_sets_overlap():
    values = np.random.default_rng(3).integers(0, 1 << 63, (2000, 220)).astype(np.uint64)
    same = signatures(list(values[:, :210]), 144) == signatures(list(values[:, 10:]), 144)
    assert abs(same.mean() - 200 / 220) < 0.005
    bands = same.reshape(2000, 24, 6).all(2)
    assert abs(bands.mean() - (200 / 220) ** 6) < 0.01 and bands.any(1).all()


@pytest.mark.parametrize("by_words", [True, False])
def test_repeated_passages(docs, texts, by_words):
    units = [(i, re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) if by_words else (t or "").encode()) for i, t in texts]
    holder = {}
    for i, u in units:
        for k in range(len(u) - 49 if i is not None else 0):
            key = tuple(u[k:k + 50])
            holder[key] = min(i, holder.get(key, i))
    expected = Counter()
    for i, u in units:
        gone = np.zeros(len(u), bool)
        for k in range(len(u) - 49 if i is not None else 0):
            if holder[tuple(u[k:k + 50])] < i:
                gone[k:k + 50] = True
        left = [x for x, g in zip(u, gone) if not g]
        expected[i, len(u), int(gone.sum()), b" ".join(left) if by_words else bytes(left)] += 1
    remove = remove_repeated_words if by_words else remove_repeated_bytes
    assert Counter((r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in remove(docs).collect()) == expected
    assert any(removed for _, _, removed, _ in expected)


def test_anchors_travel_in_one_row_per_shard_in_any_order():
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices("abcdef ", k=300)), i // 4) for i in range(2000)]
    found = []
    for given in (rows, rng.sample(rows, len(rows))):
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*given)], names=["doc_id", "text", "block"])
        packed = [r for b in anchors_by_shard(iter([batch]), Units(words=False, gram=16), 50, 12) for r in b.to_pylist()]
        assert sorted(r["shard"] for r in packed) == list(range(12))
        found.append({
            (r["shard"], block, gram) for r in packed for block, gram in zip(
                np.repeat(np.frombuffer(r["blocks"], np.int64), np.frombuffer(r["sizes"], np.int32)).tolist(),
                np.frombuffer(r["grams"], np.uint32).tolist(), strict=True)})
    assert found[0] == found[1] and len({block for _, block, _ in found[0]}) == 500


def test_columns_are_carried_past_passage_removal(docs):
    rows = remove_repeated_bytes(docs, carry=["source", "spans"]).select("carried.*").collect()
    assert len(rows) == docs.count() and all(tuple(r) == ("s", "y") for r in rows)


def test_token_counts_and_files(spark, docs, texts):
    from tokenizers import Tokenizer

    file = read("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(file)
    ids = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in texts]
    counts = count_tokens(docs, file).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in counts) == Counter((i, len(x)) for i, x in ids)
    path = new_run_folder(spark, "token_files_test")
    write_token_files(docs, file, path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((i, (*x, 0)) for i, x in ids)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)


def test_packed_values_of_all_lengths():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    for n in range(len(values) + 1):
        assert unpack(*pack(values[:n]), n).tolist() == values[:n].tolist()


def test_subwords_decode_to_their_text(docs, texts):
    import sentencepiece

    model = read("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = encode_subwords(docs, model, rate=0.0).collect()
    assert all(r.restored for r in plain)
    by_id = {i: t for i, t in texts if i is not None}
    assert all(r.ids == library.encode(by_id[r.doc_id] or "") for r in plain if r.doc_id is not None and "▁" not in (by_id[r.doc_id] or ""))
    varied = encode_subwords(docs, model, rate=0.2, seed=3)
    rows = varied.collect()
    assert sum(r.n_tokens for r in rows) > sum(r.n_tokens for r in plain)
    assert Counter((r.doc_id, tuple(r.ids)) for r in varied.collect()) == Counter((r.doc_id, tuple(r.ids)) for r in rows)
    assert Counter((r.doc_id, r.text) for r in decode_subwords(varied, model).collect()) == Counter((i, t or "") for i, t in texts)


def test_a_repeated_word_varies_within_a_document(spark):
    """Against merging every word on its own, with its document's and place's key."""
    text = "wonderfully " * 2000 + "a" * 40 + " wonderfully"
    coder, rate = Subwords(read("piece_bpe_32k.model"), 0.1, 0), 0.1
    ids, offsets = coder.encode([text, text], np.array([5, 6]))
    first, second = (ids[a:b].tolist() for a, b in zip(offsets, offsets[1:]))
    assert first != second
    words = Counter()
    key = int(mix(np.array([5], np.uint64))[0])
    expected = []
    for place, word in enumerate(f" {text}".replace(" ", "\n ").split("\n")[1:]):
        own, _ = coder.merge(word, int(mix(np.array([(key + place) % 2**64], np.uint64))[0]))
        words[tuple(own)] += 1
        expected += own
    assert first == expected and len(words) > 5
    usual = coder.merge(" wonderfully", None)[0]
    assert words[tuple(usual)] == words.most_common(1)[0][1]
    row = encode_subwords(spark.createDataFrame([(5, text)], "doc_id long, text string"), read("piece_bpe_32k.model"), rate).first()
    assert row.ids == expected and row.restored


@pytest.mark.parametrize("rate", [0.0, 0.3])
def test_words_merged_together_get_the_ids_of_single_merges(texts, rate):
    together, alone = (Subwords(read("piece_bpe_32k.model"), rate, 1) for _ in range(2))
    alone.short = 0
    rows = [t for _, t in texts]
    for a, b in zip(together.encode(rows, np.arange(len(rows))), alone.encode(rows, np.arange(len(rows)))):
        assert a.tolist() == b.tolist()


def test_licenses(docs, texts):
    found = {r.doc_id: r for r in scan_licenses(docs).collect() if r.doc_id is not None}
    notice, cc = (next(i for i, t in texts if t and t.startswith(s)) for s in ("Under the MIT", "CC BY"))
    row = found[notice]
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels, row.labels) == (8, 2, 0, 4, "mit", "mit")
    assert found[cc].base_labels == "cc-by-nc"
    assert all(r.n_base == 0 and r.first_word is None and r.labels == "" for i, r in found.items() if i not in (notice, cc))


def test_quality_figures(spark, docs, texts):
    labels = spark.createDataFrame([(i, 1) for i in range(0, 40)], "doc_id long, quality int")
    rows = judge_quality(docs, labels).collect()
    expected = Counter()
    for i, text in texts:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        seen, covered = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4)), set()
        for k in range(len(words) - 4):
            if seen[tuple(words[k:k + 5])] > 1:
                covered |= set(range(k, k + 5))
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows) == expected
    assert not any(r.kept and r.base_failed for r in rows)


def test_quality_threshold_ignores_documents_that_fail_anyway(spark, docs, texts):
    labels = spark.createDataFrame([(i, 1) for i, _ in texts if i is not None], "doc_id long, quality int")
    rows = judge_quality(docs, labels, trusted=20, reject=0.1).filter("doc_id is not null and not base_failed").collect()
    scores = sorted(r.score for r in rows)
    least = scores[-(-len(scores) // 10) - 1]
    assert all(r.kept == (r.score >= least) for r in rows)


def test_quality_on_held_out_labels(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_quality(docs, labels.filter("doc_id % 2 = 0")).select("doc_id", "kept")
    rows = labels.filter("doc_id % 2 = 1").join(judged, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in rows}
    assert kept[1] > 0.95 and kept[0] < 0.5


def test_schedule_stays_within_one_block():
    weights = [1, 30, 7, 12, 50]
    slots = schedule(weights)
    assert sorted(s for own in slots for s in own) == list(range(100))
    for own, weight in zip(slots, weights):
        served = np.cumsum(np.isin(np.arange(100), own))
        assert np.abs(served - weight * np.arange(1, 101) / 100).max() < 1


def test_mix_places_every_row(docs, texts):
    rows = mix_sources(docs, {"s": 3}, block_bytes=500).collect()
    assert len(rows) == len(texts)
    assert all(r.slot is not None and r.kept == "x" for r in rows)


def test_small_sources_keep_their_own_weights(spark):
    rows = [(i, "x" * 100, f"small {i}" if i < 2000 else "large") for i in range(3000)]
    weights = tempered_weights(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert weights == {"large": 16, None: 984}  # 100,000 ** 0.5 against 2000 * 100 ** 0.5


def test_pooled_sources_take_turns(spark):
    rows = [(i, "x" * 100, "a" if i < 100 else "b") for i in range(500)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {}, block_bytes=1000).collect()
    for blocks in (10, 20, 30):  # b has four times the text and twice the weight; a ends with block 30
        found = Counter(r.source for r in mixed if r.slot < blocks)
        assert abs(found["a"] - blocks * 10 / 3) <= 1 and abs(found["b"] - blocks * 20 / 3) <= 1


def test_many_small_sources_fill_their_slots_by_deadline(spark):
    """Together they stay within one document of their share, and each source
    within two documents of its own; input columns may have any names."""
    draw = random.Random(8)
    rows = [(n, draw.randint(1, 900), f"s{n % 700}" if n % 3 else None, 1, 2) for n in range(5000)]
    frame = spark.createDataFrame(rows, "doc_id long, size int, source string, class int, start int").repartition(6)
    block = 20_000
    found = mix_sources(frame, {}, block_bytes=block, size="size").orderBy("block", "turn").collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(rows)
    totals, volume, placed = Counter(), 0, Counter()
    for r in found:
        totals[r.source] += r["size"]
    for r in found:
        placed[r.block] += r["size"]
    for number in range(max(placed)):
        volume += placed[number]
        assert abs(volume - (number + 1) * block) < 900
    done = Counter()
    for r in found:  # every source has had the same multiple of its volume's root, or is spent
        if r.block < 30:
            done[r.source] += r["size"]
    level = done[None] / totals[None] ** 0.5
    assert all(abs(done[s] - min(totals[s], level * totals[s] ** 0.5)) <= 2 * 900 for s in totals)


def test_encoded_documents_follow_the_mix(spark, docs):
    """Also when the mixed documents come back in several files and any order."""
    mixed = mix_by_source(spark, docs, "")
    rows = encode(spark, mixed.repartition(5, "doc_id"), "").collect()
    places = [(r.slot, r.turn) for r in rows]
    assert places == sorted((r.slot, r.turn) for r in mixed.collect())


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 8))
    rows = np.concatenate([base, base[:9] + 0.01 * rng.standard_normal((9, 8)), base[:3], np.repeat(base[:1], 4, 0)]).astype(np.float32)
    labels = rng.integers(0, 2, len(rows)).tolist()
    odd = [(100, 0, None), (101, 0, [0.0] * 8), (102, 0, [float("nan")] * 8), (103, None, rows[0].tolist()), (104, 0, [1.0]), (None, 0, rows[0].tolist())]
    data = [(i, label, r.tolist()) for i, (label, r) in enumerate(zip(labels, rows))]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data + odd, "vec_id long, label int, embedding array<float>")).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    assert [found[i].n_links for i in range(len(rows))] == linked.sum(1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (100, 101, 102, 103, 104, None))


def test_large_groups_are_compared_whole(spark):
    base = np.random.default_rng(4).standard_normal((1500, 16))
    rows = np.concatenate([base, base + 0.001]).tolist()
    data = spark.createDataFrame([(i, 0, r) for i, r in enumerate(rows)], "vec_id long, cell int, embedding array<float>")
    found = {(r.src, r.dst) for r in compare_groups(data, "cell", 1, 1, 0.98).collect()}
    assert found >= {(i, (i + 1500) % 3000) for i in range(3000)}


def test_links_between_tight_clusters_are_kept(spark):
    """Two clusters whose members all have their nearest neighbours at home."""
    rng = np.random.default_rng(6)
    centre = np.eye(16)[0]
    other = 0.985 * centre + (1 - 0.985 ** 2) ** 0.5 * np.eye(16)[1]
    rows = np.concatenate([c + 0.001 * rng.standard_normal((12, 16)) for c in (centre, other)]).tolist()
    data = spark.createDataFrame([(i, 0, r) for i, r in enumerate(rows)], "vec_id long, cell int, embedding array<float>")
    graph = keep_best(compare_groups(data, "cell", 6, 6, 0.98), 6, 6, 0.98)
    groups = connected_components(graph.filter("cosine is null or cosine >= 0.98").select("src", "dst")).collect()
    assert {r.node: r.component for r in groups} == dict.fromkeys(range(24), 0)
    found = near_vectors(data.withColumnRenamed("cell", "label")).collect()
    assert all(r.n_links == 23 and r.component_id == 0 for r in found)


def test_lists_full_of_near_copies_grow(spark):
    rng = np.random.default_rng(9)
    base = rng.standard_normal((200, 8))
    base[100:140] = base[0] + 0.001 * rng.standard_normal((40, 8))
    vectors = spark.createDataFrame([(i, 0, r) for i, r in enumerate(base.tolist())], "vec_id long, label int, embedding array<float>")
    for rounds, longest in ((0, 2), (2, 8)):
        graph = neighbour_graph(vectors, 0.98, 2, rounds, 1, 2, 0).filter("cosine is not null").collect()
        copies, others = (Counter(r.src for r in graph if (r.cosine >= 0.98) == near) for near in (True, False))
        assert max(copies.values()) == longest and max(others.values()) == 2
        assert set(copies) == {0, *range(100, 140)}


def test_audit_sees_small_groups(spark):
    """One large group that is found whole, and 20 pairs that are all missed."""
    rng = np.random.default_rng(8)
    base = rng.standard_normal((3000, 16))
    base[2700:2980] = base[0] + 0.001 * rng.standard_normal((280, 16))
    base[2980:] = base[1:21]
    vectors = spark.createDataFrame([(i, 0, r) for i, r in enumerate(base.tolist())], "vec_id long, label int, embedding array<float>")
    groups = spark.createDataFrame([(i, 0) for i in [0, *range(2700, 2980)]], "node long, component long")
    assert audit_recall(vectors, groups, 0.98, enough=3000) == pytest.approx(281 / 321)
    assert audit_recall(vectors.filter("vec_id between 1 and 2699 or vec_id = 2999"), groups, 0.98) == 0
    assert audit_recall(vectors.filter("vec_id between 1 and 2699"), groups, 0.98) == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], KIND)
    assert near_duplicates(none).collect() == remove_repeated_words(none).collect() == remove_repeated_bytes(none).collect() == []
    assert scan_licenses(none).collect() == mix_sources(none, {}).collect() == []
    assert judge_quality(none, spark.createDataFrame([], "doc_id long, quality int")).collect() == []
    assert near_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).collect() == []
    path = new_run_folder(spark, "token_files_test")
    write_token_files(none, read("byte_bpe_50k.json").decode(), path)
    assert read_token_files(spark, path).collect() == []
