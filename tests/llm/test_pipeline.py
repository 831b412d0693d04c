"""The corpus pipeline over a small table."""

import corpus_pipeline


def test_stages_follow_each_other(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{spark.sparkContext.getCheckpointDir()}/{name.replace(' ', '-')}"
        stage(spark, docs, sf001).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns, name
        sizes.append(docs.count())
    toxic, single, hidden, mixed = sizes[1:]
    assert sizes[0] > toxic > single == hidden > mixed > 0.5 * single
    assert docs.where("text rlike '[a-z]@mail[0-9]'").isEmpty()
    assert docs.where("text rlike 'token = .[0-9a-f]{40}'").isEmpty()
    ids = corpus_pipeline.run(spark, sf001)
    assert ids.count() == mixed and ids.where("token_ids is null").isEmpty()
