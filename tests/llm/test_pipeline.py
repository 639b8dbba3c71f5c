"""Every stage of the corpus pipeline against plain Python, on made-up documents whose further columns have awkward names."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

OWN = ["score", "row_key", "kept_text", "n_lines", "n_removed", "epochs"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} double" for name in OWN)
NOTICE = "all rights reserved by the publisher"


def words(rng, n):
    return [f"word{rng.randrange(2000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [" ".join(words(rng, 60)) for _ in range(60)]
    texts += [t + " ending" for t in texts[:10]]  # near copies
    texts += [texts[i] + "\n" + NOTICE + " \r\n" + texts[i + 1] for i in range(10, 34, 2)]  # a notice on twelve sites
    texts += [BENCHMARK[i % 3] + " " + " ".join(words(rng, 40)) for i in range(6)]
    texts += [None, "", " \n ", NOTICE, "short text", texts[40], "# $ % " * 90]
    rows = [(i, t, "en", f"site{i % 14}" if i % 9 else None, len(t or "")) + tuple(rng.random() for _ in OWN) for i, t in enumerate(texts)]
    return rows + rows[-3:-2]


BENCHMARK = [" ".join(words(random.Random(k), 12)) for k in range(3)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(f"i{k}", t) for k, t in enumerate(BENCHMARK)] + [(None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(r[0], int("#" not in (r[1] or "#")), 0) for r in rows[::2]] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def outcome(spark, stage, rows, folder, changed=()):
    """What a stage keeps; all columns but those in `changed` must be as they were."""
    df = stage(spark, spark.createDataFrame(rows, SCHEMA), folder)
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    assert df.columns[: len(names)] == names
    got = df.collect()
    before = {r[0]: r for r in rows}
    for r in got:
        assert all(r[i] == before[r.doc_id][i] for i, name in enumerate(names) if name not in changed)
    return got


def test_quality_stage_keeps_what_the_model_accepts(spark, rows, folder):
    model = pipeline.train(spark.createDataFrame(rows, SCHEMA), spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "label"))
    scored = pipeline.score(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), model).collect()
    want = sorted(r.doc_id for r in scored if r.score >= pipeline.LEAST_SCORE)
    assert sorted(r.doc_id for r in outcome(spark, pipeline.drop_low_quality, rows, folder)) == want and len(want) >= 80


def test_boilerplate_stage(spark, rows, folder):
    got = {r.doc_id: r for r in outcome(spark, pipeline.drop_boilerplate_lines, rows, folder, ("text", "n_chars"))}
    assert len(got) == len({r[0] for r in rows})
    for i, text, *_ in rows:
        left = [x for x in (text or "").split("\n") if x.strip() != NOTICE]
        want = "\n".join(left) if any(x.strip() for x in left) else text
        assert got[i].text == want and got[i].n_chars == len(want or "")


def test_near_duplicate_stage(spark, rows, folder):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in sets):
            break
    assert sorted(r.doc_id for r in outcome(spark, pipeline.drop_near_duplicates, rows, folder)) == sorted(set(group.values()))


def test_contamination_stage(spark, rows, folder):
    windows = {" ".join(t.split()[k : k + 10]) for t in BENCHMARK for k in range(3)}
    want = sorted(r[0] for r in rows if not any(w in (r[1] or "") for w in windows))
    assert len(want) == len(rows) - 6
    assert sorted(r.doc_id for r in outcome(spark, pipeline.drop_contaminated, rows, folder)) == want


def test_mixing_stage(spark, rows, folder):
    got = outcome(spark, pipeline.mix_to_weights, rows, folder)
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    assert all(size[r.doc_id] for r in got)
    assert abs(sum(size[r.doc_id] for r in got) / (1.5 * sum(size[r[0]] for r in rows)) - 1) < 0.15


def test_mix_weighs_by_stored_scores_in_sql(spark, rows, folder):
    scored = pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert scored.columns[-1] == pipeline.SCORE
    best = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(1e-6)
    docs = pipeline.saved(scored.withColumn(pipeline.SCORE, best).withColumn("source", F.lit("one")), "scored")
    mixed = pipeline.mix_to_weights(spark, docs, folder)
    assert "MapInArrow" not in mixed._jdf.queryExecution().toString()
    assert mixed.columns == [*scored.columns[:-1], "epoch"]
    twice = [r.doc_id % 2 for r in mixed.where("epoch = 2").collect()]
    assert twice.count(0) > 3 * twice.count(1)


def test_whole_pipeline(spark, rows, folder, tmp_path):
    got = pipeline.run(spark, folder)
    assert got.columns == [c.split()[0] for c in SCHEMA.split(", ")] + ["epoch"]
    kept = {r.doc_id for r in got.collect()}
    near_copies, contaminated = set(range(60, 70)), set(range(82, 88))
    assert kept and not kept & (near_copies | contaminated)
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert pipeline.run(spark, str(tmp_path)).collect() == []
