"""Each corpus operator against a plain version, and on rows of every odd kind."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from nestlake.llm import language, lines, mixing, neighbours, pieces, quality, sharding, simhash, suffixes, toxicity
from nestlake.llm.components import components
from tests.conftest import spark  # noqa: F401

SCHEMA = "doc_id long, text string, source string, `odd.name` string, size string, fingerprint string, copy string"
WORDS = "the of and river stone walks under bright quiet house green seven letters carry morning".split()


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    passage = words(1, 60)
    made = {i: words(i + 10, 20 + i) for i in range(12)}
    made |= {20: made[3], 21: made[3] + " end", 22: "", 23: None, 24: " \t\n ", 25: f"Start.\n{passage}\nsome own words here",
             26: f"other opening line here\n{passage.upper()}", 27: "né à l'été, ça ▁ va  bien 漢字 🙂 ",
             28: "again and " * 300, 29: words(5, 9000), 30: f"{passage} {passage}", 31: "12 ## $$"}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):  # noqa: F811
    rows = [(i, t, None if i == 5 else f"s{i % 3}", "x", "y", "z", None) for i, t in texts.items()]
    rows += [rows[0], rows[0], (None, "text without an id of its own", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def run_all(docs):
    model = toxicity.ToxicityMachine(["idiot"])
    network = language.ByteNetwork(["en", "fr"])
    return {
        "lines": lines.drop_repeated_units(docs), "prints": simhash.near_duplicates(docs),
        "strings": suffixes.drop_repeated_strings(docs), "mix": mixing.mix(docs),
        "pieces": pieces.encode_documents(docs), "shards": sharding.shard(docs, 4),
        "language": language.detect(docs, network), "quality": quality.judge(docs),
        "toxicity": toxicity.rate_toxicity(docs, model),
    }


def test_odd_rows_and_clashing_columns_keep_every_row(docs):
    for name, result in run_all(docs).items():
        assert len(set(c.lower() for c in result.columns)) == len(result.columns), name
        assert "odd.name" in result.columns, name
        rows = result.collect()
        assert name == "mix" or len(rows) == 27, name


def test_empty_tables_give_empty_results(spark):  # noqa: F811
    empty = spark.createDataFrame([], SCHEMA)
    for name, result in run_all(empty).items():
        assert result.count() == 0, name
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.col("vec_id") % 2 == 0).count() == 0


def test_measures_match_a_plain_count(docs, texts):
    for row in quality.judge(docs.where("doc_id is not null")).collect():
        text = texts[row["doc_id"]] or ""
        found = [w for w in __import__("re").split("[ \t-\r]+", text) if w]
        seen = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        covered = {i + j for i in range(len(found) - 7) if seen[tuple(found[i:i + 8])] > 1 for j in range(8)}
        full = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        want = (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(full) - len(set(full)), len(covered))
        assert tuple(row[m] for m in quality.MEASURES) == want
        assert row["base_failed"] == (len(found) < 20 or 100 * len(covered) > 30 * len(found))
        assert not (row["kept"] and row["base_failed"])


def test_a_failing_host_is_rejected_whole(spark):  # noqa: F811
    rows = [(i, words(i, 30) if i % 10 == 0 or i >= 50 else "short", "bad" if i < 50 else "good") for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["doc_id"] for r in quality.keep_good(table).collect()} == set(range(50, 100))
    assert {r["doc_id"] for r in quality.judge(table).where("kept").collect()} == set(range(50, 100))


@pytest.mark.parametrize("size", [1, 5, 40])
def test_hosts_of_one_failure_rate_are_all_kept(spark, size):
    rows = spark.range(8000).selectExpr(f"concat('h', id div {size}) AS source", "pmod(xxhash64(id), 10) < 4 AS failed")
    verdicts = quality.host_verdicts(rows, "source", F.col("failed"))
    assert verdicts.where("not host_passes").count() == 0
    rates = verdicts.agg(F.min("failure_rate"), F.max("failure_rate")).first()
    assert 0.3 < rates[0] <= rates[1] < 0.5


CLASHES = ("host documents _m _host unit _key rank place first times removed _rate _draw _source _order _fp fp node root _id "
           "key _range range size _found _text _row row others high low start failures rate").split()


def test_no_other_column_clashes_with_a_name_inside(spark):
    made = [(i, words(i % 9, 30), "s", *[f"{c}{i}" for c in CLASHES]) for i in range(30)]
    table = spark.createDataFrame(made, "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHES))
    results = run_all(table) | {"good": quality.keep_good(table), "one each": simhash.keep_one_each(table)}
    for name, result in results.items():
        replaced = {"removed", "rate", "size"}
        for row in result.collect():
            assert all(row[c] == f"{c}{row['doc_id']}" for c in CLASHES if c not in replaced), name


def test_equal_texts_share_a_shard(spark):
    rows = [(i, words(i // 4, 40)) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    shards = {}
    for r in sharding.shard(table, 7).collect():
        shards.setdefault(rows[r["doc_id"]][1], set()).add(r["shard"])
    assert all(len(found) == 1 for found in shards.values())


def test_symbols_and_repeated_lines_reject_a_document(spark):
    # The symbol-ridden and repetitive texts are made up for this test.
    different = [words(i, 5) for i in range(12)]
    made = {1: words(1, 60), 2: words(2, 60).replace(" ", " | "), 3: words(3, 60) + " $5 & more",
            4: "\n".join([*different, different[0]]), 5: "\n".join([words(6, 90), *["read more"] * 4])}
    table = spark.createDataFrame([(i, t, "s") for i, t in made.items()], "doc_id long, text string, source string")
    judged = quality.judge(table, max_rate=1.0).collect()
    assert not any(r["base_failed"] for r in judged)
    assert {r["doc_id"] for r in judged if r["kept"]} == {1, 3, 4}
    assert {r["doc_id"] for r in quality.keep_good(table, max_rate=1.0).collect()} == {1, 3, 4}
    assert all(abs(r["failure_rate"] - 0.4) < 0.01 for r in judged)


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    n = min(3, len(found))
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + n]), 42) for i in range(len(found) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs.where("doc_id is not null")).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    reach = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            reach[a] = min(reach[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", reach[i]) for i in texts}
    kept = simhash.keep_one_each(docs.where("doc_id is not null")).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(reach.values()))


def test_links_join_every_pair_within_two_bits(spark):  # noqa: F811
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    for v in list(values):
        for _ in range(4):
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.append(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    roots = {r["node"]: r["root"] for r in components(simhash.fingerprint_links(
        spark.createDataFrame([(v,) for v in signed], "fp long"))).collect()}
    for a, x in zip(signed, values):
        for b, y in zip(signed, values):
            if (x ^ y).bit_count() <= 2:
                assert roots.get(a, a) == roots.get(b, b)
    assert len({roots.get(v, v) for v in signed}) == 40


def test_repeated_lines_leave_only_the_first(docs, texts):
    got = {r["doc_id"]: r for r in lines.drop_repeated_units(docs).collect()}
    assert got[25]["text"] == texts[25] and got[26]["text"] == "other opening line here"
    start = texts[26].index("\n") + 1
    assert [tuple(r) for r in got[26]["removed"]] == [(start - 1, len(texts[26]), 25)]
    for i, text in texts.items():
        cuts = {n for r in got[i]["removed"] for n in range(r["start"], r["end"])}
        assert text is None or "".join(c for n, c in enumerate(text) if n not in cuts) == got[i]["text"], i
    assert got[3]["text"] == texts[3] and got[20]["text"] == "" and got[23]["text"] is None
    assert got[0]["text"] == texts[0]


def test_a_passage_inside_different_lines_leaves_only_the_first(spark):
    passage = f"{words(1, 12)}. Yes. {words(2, 9)}! {words(3, 15)}."
    line = f"No. {words(4, 8)}. Oh."
    made = {1: f"{words(5, 9)}. {passage} {words(6, 7)}.", 2: f"{words(7, 6)}. {passage} {words(8, 9)}.\nown last line here",
            3: f"{line}\n\nnext", 4: f"own first line here\n{line}\n\nnext one", 5: "Oh. No. Oh. No."}
    table = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in lines.drop_repeated_units(table).collect()}
    assert all(got[i]["text"] == made[i] for i in (1, 3, 5))
    assert got[2]["text"] == made[2].replace(passage + " ", "")
    assert "".join(made[2][r["start"]:r["end"]] for r in got[2]["removed"]) == passage + " "
    assert got[4]["text"] == "own first line here\n\nnext one"


def test_repeated_lines_without_spaces_are_cut(spark):
    chinese = "河边的石头在安静的早晨慢慢地变得明亮起来，孩子们带着七封信走过绿色的房子。"
    thai = "ก้อนหินริมแม่น้ำค่อยๆสว่างขึ้นในเช้าที่เงียบสงบ"
    made = {1: f"{chinese}\n{thai}\n早上好", 2: f"first\n{chinese}\n早上好", 3: f"second\n{thai}\nthird",
            4: f"昨天晚上我们在山上的小木屋里一起听了很久很久的雨声。{chinese}"}
    table = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_units(table).collect()}
    assert got == {1: made[1], 2: "first\n早上好", 3: "second\nthird", 4: made[4].replace(chinese, "")}


@pytest.mark.parametrize("part_runs", [4096, 3])
def test_repeated_strings_match_brute_force(docs, monkeypatch, part_runs):
    monkeypatch.setattr(suffixes, "PART_RUNS", part_runs)
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    want = []
    for i, t in rows:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        want.append((str(i), bytes(b for b, g in zip(t, gone) if not g)))
    got = [(str(r["doc_id"]), bytes(r["kept"])) for r in suffixes.drop_repeated_strings(docs).collect()]
    assert sorted(got) == sorted(want)


def test_runs_do_not_depend_on_the_texts_hashed_with_them(texts, monkeypatch):
    """Short texts share a pass of hashing, and no run crosses from one into the next."""
    given = pa.array([*texts.values(), None, "", "é" * 100, "x" * 199, "x" * 200, "x" * 201, *[words(7, 40)] * 200, ""])
    alone = [suffixes.listed_runs(given[i:i + 1], 200).to_pylist()[0] for i in range(len(given))]
    for text, found in zip(given.to_pylist(), alone):
        assert sum(r["n"] for r in found) == max(0, len((text or "").encode()) - 199)
        assert [r["at"] for r in found[1:]] == [r["at"] + r["n"] for r in found[:-1]]
    passes, hashes = [], suffixes.string_hashes
    monkeypatch.setattr(suffixes, "string_hashes", lambda data, length: passes.append(len(data)) or hashes(data, length))
    assert suffixes.listed_runs(given, 200).to_pylist() == alone
    assert len(passes) < len(given) / 10
    assert suffixes.listed_runs(given[:0], 200).to_pylist() == []


@pytest.mark.parametrize("length", [16, 17, 32, 200])
def test_hashes_at_some_places_equal_those_at_all(length):
    data = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    places = np.array([0, 5, 1000 - length])
    found = suffixes.hashes_at(places, suffixes.string_hashes(data, suffixes.TOKEN_BYTES), length)
    assert found.tolist() == suffixes.string_hashes(data, length)[places].tolist()


@pytest.mark.parametrize("length", [16, 21, 40])
def test_tied_suffixes_are_the_equal_strings_of_a_group(length):
    """Strings of few letters, so that many share a beginning and some are equal."""
    rng = np.random.default_rng(length)
    block = rng.integers(0, 2, 60)
    data = np.concatenate([rng.integers(0, 2, 300), block, [255, 0], block, np.zeros(90, int)]).astype(np.uint8)
    at = rng.permutation(len(data) - length + 1)
    group = np.sort(rng.integers(0, 3, len(at)))
    found, sets = suffixes.tied_suffixes(suffixes.letters(data), at, group, length)
    strings = [(g, data[a:a + length].tobytes()) for g, a in zip(group.tolist(), at.tolist())]
    times = Counter(strings)
    assert sorted(found.tolist()) == [i for i, x in enumerate(strings) if times[x] > 1]
    named = {(s, strings[i]) for s, i in zip(sets.tolist(), found.tolist())}
    assert len(named) == len(set(sets.tolist())) == sum(n > 1 for n in times.values())


def test_mix_meets_the_weights_and_repeats_itself(spark):  # noqa: F811
    rows = [(i, words(i, 10), "rare" if i % 50 == 0 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(table, weights={"rare": 1.0}, size=0.5)
    got = mixed.collect()
    assert {r["source"] for r in got} == {"rare"} and abs(len(got) - 1500) < 200
    assert Counter(r["doc_id"] for r in got) == Counter(r["doc_id"] for r in mixing.mix(table, weights={"rare": 1}, size=0.5).collect())
    assert abs(mixing.mix(table, flattening=1.0).count() - 3000) < 250


def test_ids_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in pieces.encode_documents(docs.where("doc_id is not null")).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert row["token_ids"] == ids and row["decoded"] == library.decode(ids)
    segmenter = pieces.Segmenter(pieces.read_model())
    odd = [" a", "a  b", "   ", " ", "a ", "▁a▁▁b", "\n a\n", "\x00 x", "ﬁ  ½ 　 é", "</s> <s>", "  a b"]
    assert [x.tolist() for x in segmenter.encode(odd)] == library.encode(odd, add_eos=True)


def test_shards_are_even_and_slots_gapless(spark):  # noqa: F811
    rows = [(i, "same text" if i % 3 == 0 else words(i, i % 40)) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.shard(table, 5).collect()
    by_shard = {s: [r for r in got if r["shard"] == s] for s in range(5)}
    sizes = [sum(r["size"] for r in x) for x in by_shard.values()]
    assert sum(sizes) == sum(len((t or "").encode()) + 16 for _, t in rows) and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r["slot"] for r in x) == list(range(len(x))) for x in by_shard.values())


def test_neighbours_match_brute_force(spark):  # noqa: F811
    rng = np.random.default_rng(2)
    data = rng.normal(size=(1500, 16)).astype(np.float32)
    data[700:] = data[:800] + 0.2 * rng.normal(size=(800, 16)).astype(np.float32)
    data[100:160] = data[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    bad = [(2000, None), (2010, [0.0] * 16), (2020, [float("nan")] * 16), (2030, [None] * 16)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = 0
    exact = data.astype(float)
    for q in range(0, 1500, 10):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        far[q] = np.inf
        hits += len(set(np.lexsort((np.arange(1500), far))[:10]) & {v for v, _ in got[q].values()})
        assert sorted(got[q]) == list(range(1, 11)) and all(abs(far[v] - s) < 1e-12 for v, s in got[q].values())
    assert set(got) == set(range(0, 1500, 10)) and hits >= 0.9 * 1500
    assert [got[0][k][0] for k in range(1, 11)] == list(range(100, 110))
    few = neighbours.nearest(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert len(few) == 3


def test_neighbours_of_real_width_are_found(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = table.select("vec_id", "embedding").collect()
    ids, data = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for at in np.flatnonzero(ids % 10 == 0):
        far = np.sqrt(((data - data[at]) ** 2).sum(1))
        far[at] = np.inf
        hits += len(got[ids[at]] & set(ids[np.lexsort((ids, far))[:10]].tolist()))
    assert hits >= 0.95 * 10 * len(got)


def test_languages_are_told_apart_on_held_out_texts(spark, ):  # noqa: F811
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = language.run_languages(spark, folder).collect()
    held = [r for r in rows if r["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held]) > 0.93


def test_copies_and_common_languages_do_not_fill_the_sample(spark):
    rows = [("the same text", "en")] * 3000 + [(words(i, 12), "en") for i in range(3000)]
    rows += [(words(i, 12), "fr") for i in range(5000, 6000)] + [(words(i, 12), "de") for i in range(9000, 9020)]
    table = spark.createDataFrame(rows, "text string, lang string")
    sample = language.training_sample(table, "text", "lang", 600).collect()
    found = Counter(r["label"] for r in sample)
    assert len(sample) == len(set(sample)) == 600
    assert found["de"] == 20 and abs(found["en"] - found["fr"]) <= 2


def test_toxic_words_are_found_with_gaps_and_extra_letters():
    rng = random.Random(4)
    # The insults and sentences are made up for this test.
    clean = [words(i, rng.randrange(5, 60)) + "." for i in range(300)]
    toxic = [t.replace(" ", f" {rng.choice(['blockhead', 'nitwit'])} ", 1) for t in clean[:150]]
    labels = np.array([True] * 150 + [False] * 150)
    texts = toxic + clean[150:]
    machine = toxicity.ToxicityMachine(toxicity.choose_landmarks(texts, labels)).fit(texts, labels, labels.mean())
    scores = machine.score(["you n i t w i t now", "what a blockxhead", "a b.l.o.c.k.head here", words(900, 50), ""])
    assert (scores[:3] >= 0.5).all() and (scores[3:] < 0.5).all()


def test_held_out_labels_do_not_touch_the_scores(spark, tmp_path):
    """The insults are made up for this test. Half the texts have one; other labels outside the
    folds that are learned change nothing."""
    texts = [(i, words(i, 12).replace(" ", " blockhead ", 1) if i % 2 else words(i, 12)) for i in range(300)]
    found = []
    for flipped in (False, True):
        folder = tmp_path / str(flipped)
        labels = [(i, 1 - i % 2 if flipped and zlib.crc32(str(i).encode()) % 5 == 0 else i % 2) for i, _ in texts]
        spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        found.append({r["doc_id"]: (r["held_out"], r["score"], r["predicted"]) for r in toxicity.run_toxicity(spark, str(folder)).collect()})
    assert found[0] == found[1]
    assert all(found[0][i][2] == i % 2 and found[0][i][0] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, _ in texts)


def test_digests_of_the_round_trip(spark, tmp_path):  # noqa: F811
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in pieces.run_piece_round_trip(spark, str(tmp_path)).collect()}
    assert got[1]["decoded_sha256"] == hashlib.sha256(b"a b").hexdigest()
    assert got[2]["ids_sha256"] == hashlib.sha256(b"2").hexdigest() and got[2]["n_tokens"] == 1
