"""The corpus pipeline over a small table of made-up documents with planted copies, insults and secrets."""

import random

import corpus_pipeline
from tests.llm.helpers import documents, words


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(7)
    clean = [words(rng, 60, 5000) for _ in range(30)]
    near = clean[3].split()
    near[-1] = "changed"
    toxic = [f"{words(rng, 20, 5000)} you stupid idiot, pathetic moron and scum" for _ in range(12)]
    planted = [clean[2] + "\n", " ".join(near), "api_key = 'abcdefgh12345678' stands here", None, ""]
    docs = documents(spark, [*clean, *planted, *toxic])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= len(clean) + len(planted))) for i in range(len(clean) + len(planted) + 8)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id: r for r in out.collect()}
        if name != "packing":
            assert out.columns == docs.columns
            docs = spark.createDataFrame(list(kept[name].values()), docs.schema)
    # Of equal texts the longer original stays, of near copies the smaller id.
    assert set(kept["toxicity"]) == set(range(35))
    assert set(kept["exact_dedup"]) == set(range(35)) - {2, 34}
    assert set(kept["near_dedup"]) == set(range(35)) - {2, 34, 31}
    assert kept["secrets"][32].text == "[SECRET]' stands here" and kept["secrets"][32].n_chars == 21
    assert all(kept["secrets"][i].text == clean[i] for i in range(30) if i != 2)
    assert set(kept["packing"]) == set(kept["near_dedup"])
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == len(kept["packing"])
