"""Token alignment, vector clusters and text scores against plain versions, and on odd rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from nestlake.llm import alignment, clustering, scoring
from tests.conftest import spark  # noqa: F401

WORDS = "the of and river stone walks under bright quiet house green seven letters carry morning".split()
EXTRA = "source string, `odd.name` string, row string, nr string, n string, pair string, place string, vector string"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    made = {i: words(i, 15 + i) for i in range(1, 14)}
    return made | {20: "", 21: None, 22: " \t\n ", 23: "né à l'été,  ça va 漢字漢字 🙂\n\nx", 24: "a mark ▁ inside",
                   25: "plain <|endoftext|> and </s> <0x41>", 26: words(3, 9000), 27: " begins and ends with a space ",
                   28: "again " * 400, 29: "line \n next\n last\n"}


@pytest.fixture(scope="module")
def docs(spark, texts):  # noqa: F811
    rows = [(i, t, *["x"] * 8) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", *[None] * 8)], f"doc_id long, text string, {EXTRA}").repartition(3)


def plain_alignment(text):
    """Ids on both sides, groups cut at the offsets where tokens of both end, and all overlapping pairs."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    known = alignment.spelling(a_side.get_vocab())
    a = [(i, known[i]) for i in a_side.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(b_side.id_to_piece(i)[1:-1], 16)]) if b_side.is_byte(i)
          else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text)]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return [], [], []

    def spans(tokens):
        ends = np.cumsum([len(x) for _, x in tokens]).tolist()
        return [(i, e - len(x), e) for (i, x), e in zip(tokens, ends)]

    a, b = spans(a), spans(b)
    groups, first = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if first <= s and e <= end) for side in (a, b)))
        first = end
    return groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e], [len(a), len(b)]


def test_alignment_matches_every_pair_of_overlapping_tokens(docs, texts):
    short = {i: t for i, t in texts.items() if len(t or "") < 3000}
    wanted = {i: plain_alignment(t) if t else ([], [], []) for i, t in short.items()}
    rows = alignment.align(docs.where(F.col("doc_id").isin(list(short))).dropDuplicates(["doc_id"]))
    found = {r["doc_id"]: r for r in alignment.rate_links(rows.withColumn("kept", F.col("groups"))).collect()}
    counts = Counter(link for _, links, _ in wanted.values() for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert not wanted[24][0] and wanted[23][0] and wanted[25][0]
    for i, (groups, links, sizes) in wanted.items():
        row = found[i]
        assert row["groups"] == ";".join(groups) and row["n_groups"] == len(groups), i
        assert [row["n_a"], row["n_b"]] == (sizes or [0, 0]) and row["n_links"] == len(links), i
        assert row["count_sum"] == sum(counts[x] for x in links), i
        assert row["n_best"] == sum(counts[x] == best[x[1]] for x in links), i


def test_rare_pairs_are_counted_like_common_ones(docs, monkeypatch):
    aligned = alignment.align(docs.select("doc_id", "text"))
    columns = ["doc_id", "n_links", "n_best", "count_sum"]
    wanted = sorted(map(str, alignment.rate_links(aligned).select(*columns).collect()))
    monkeypatch.setattr(alignment, "COMMON_PAIRS", 50)
    assert sorted(map(str, alignment.rate_links(aligned).select(*columns).collect())) == wanted


@pytest.mark.parametrize("spread", [1, 1000])
def test_clusters_match_a_search_of_all_centroids(spark, spread):  # noqa: F811
    rng = np.random.default_rng(spread)
    middle = rng.normal(0, spread, (6, 8))
    vectors = [(i, [float(x) for x in middle[i % 6] + rng.normal(0, 1, 8)]) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(60)]
    odd = [(2000, None), (2001, [1.0] * 7), (2002, [None] + [1.0] * 7), (2003, [float("nan")] * 8), (2004, [float("inf")] * 8)]
    df = spark.createDataFrame([(i, v, "x", "y", "z") for i, v in vectors + odd],
                               "vec_id long, embedding array<double>, vector string, row string, place string").repartition(4)
    rows = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    first = sorted(range(len(rows)), key=lambda n: hashlib.sha256(f"2:{vectors[n][0]}".encode()).hexdigest())
    centroids = rows[first[:7]]
    for moves in range(4):
        distance = ((rows[:, None] - centroids) ** 2).sum(2)
        nearest = distance.argmin(1)
        if moves < 3:
            centroids = np.array([rows[nearest == c].sum(0) // max((nearest == c).sum(), 1) if (nearest == c).any()
                                  else centroids[c] for c in range(7)])
    found = {r["vec_id"]: r for r in clustering.cluster(df, clusters=7, rounds=3, width=8).collect()}
    assert len(found) == len(vectors) and {"vector", "row", "place"} <= set(found[0].asDict())
    for n, (i, _) in enumerate(vectors):
        assert (found[i]["cluster"], found[i]["distance"]) == (nearest[n], distance[n].min())
        assert found[i]["centroid"] == centroids[nearest[n]].tolist()
        assert found[i]["cluster_inertia"] == distance.min(1)[nearest == nearest[n]].sum()
        assert found[i]["inertia"] == distance.min(1).sum()


def test_scores_match_counts_and_beat_them(docs, texts, monkeypatch):
    held_out = F.col("doc_id") % 4 == 0
    whole = scoring.score_documents(docs, held_out).collect()
    monkeypatch.setattr(scoring, "COMMON_WORDS", 40)
    few_common = {(r["doc_id"], round(r["base_score"], 6), round(r["score"], 3))
                  for r in scoring.score_documents(docs, held_out).collect()}
    split = {i: (t or "").encode().lower().split() + [b"end of text"] for i, t in texts.items()}
    learned = Counter(w for i, found in split.items() if i % 4 for w in found)
    learned.update([*split[1], b"no", b"id", b"here", b"end of text"])
    total, distinct = sum(learned.values()), len(learned)
    assert len(whole) == len(texts) + 2
    for row in whole:
        if row["doc_id"] is not None:
            found = split[row["doc_id"]]
            base = sum(math.log10((learned[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in found)
            assert (row["n_tokens"], row["train_tokens"]) == (len(found), total)
            assert row["n_known"] == sum(learned[w] > 0 for w in found) and math.isclose(row["base_score"], base)
        assert (row["doc_id"], round(row["base_score"], 6), round(row["score"], 3)) in few_common
    assert sum(r["score"] for r in whole) > sum(r["base_score"] for r in whole)


def test_every_next_word_has_its_share_of_the_probability():
    """The chances of all that may come next add up to one, after any text."""
    from nestlake.llm.recurrent import Network, Shape, first_weights
    shape = Shape(words=8, class_size=4, rare_classes=3, hidden=4)
    network = Network(first_weights(np.arange(1.0, 12.0), shape), shape)
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 11, 60).astype(np.int32) for _ in range(90)]
    before = network.score(texts).sum()
    for _ in range(3):
        network.learn(texts)
    assert network.score(texts).sum() > before
    start = texts[0][:40]
    chances = network.score([start, *(np.append(start, c).astype(np.int32) for c in range(11))])
    assert math.isclose(np.exp(chances[1:] - chances[0]).sum(), 1, rel_tol=1e-4)


def test_empty_tables_give_empty_results(spark):  # noqa: F811
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_links(alignment.align(empty)).count() == 0
    assert scoring.score_documents(empty, F.lit(False)).count() == 0
    assert clustering.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
