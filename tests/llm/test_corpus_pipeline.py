"""The cleaning pipeline on a small made-up corpus with one case for each stage."""

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    clean = [f"The {a} {b} walked slowly over the old bridge near {c} while rain fell on number {i}" for i, (a, b, c) in enumerate(zip("tall small young old quiet".split() * 8, "farmer baker doctor sailor".split() * 10, "Leeds Bonn Lyon Vigo Cork York Bath Ulm".split() * 5))]
    # Made-up insults and a made-up address.
    toxic = [f"you are a worthless idiot and a stupid loser number {i}" for i in range(40)]
    passage = "which river flows through the very old town of nowhere today"
    long = " ".join(f"word{i}" for i in range(60))
    rows = [*enumerate(clean), *((100 + i, t) for i, t in enumerate(toxic)), (200, long), (201, long + " end"), (202, "Question: " + passage + "?"), (203, "write to jane.doe@example.com please"), (204, None), (205, ""), (206, "Visit us at example.com today")]
    table = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(100 <= i < 200)) for i, _ in rows if i < 200], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(kept) == {*range(40), 200, 203, 204, 205, 206}
    assert kept[203]["text"] == "write to [EMAIL] please" and kept[203]["n_chars"] == len("write to [EMAIL] please")
    assert kept[206]["text"] == "Visit us at example.com today"
    assert kept[204]["text"] is None and not kept[205]["ids"] and len(kept[200]["ids"]) > 60
