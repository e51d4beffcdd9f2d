import corpus_pipeline
from kontor.llm import exact, simhash


def test_stages_pass_documents_on(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.schema, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.schema == columns, name
        sizes.append(docs.count())
        if name == "exact_dedup":
            assert exact.exact_duplicates(docs).filter("not kept").isEmpty()
        if name == "near_dedup":
            assert simhash.near_duplicates(docs).filter("doc_id <> component_id").isEmpty()
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3]
    words = docs.selectExpr("doc_id", "text").distinct().count()
    assert words <= sizes[3]


def test_run_packs_the_corpus(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.filter("length > 1024").isEmpty()
    assert packed.count() > 100
