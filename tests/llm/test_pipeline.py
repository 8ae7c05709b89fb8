"""The corpus pipeline on a small corpus with copies, repeated lines and a benchmark passage."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(15)

    def prose(n):
        return " ".join("".join(rng.choices(["ka", "lo", "mi", "ren"], k=3)) for _ in range(n))

    line, passage = prose(12), prose(14)
    texts = {1: f"{prose(80)}\n{line}", 2: f"{line}\n{prose(70)}", 3: "12 34", 4: None,
             5: f"{prose(30)} {passage} {prose(30)}", 7: prose(60)}
    near = texts[7].split(" ")
    texts[8] = " ".join([*near[:30], "\n", *near[30:]])  # the same words on other lines
    rows = [(i, text, "aa" if i != 2 else None, "web", len(text or "")) for i, text in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")

    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        if name != "encode":
            assert result.columns == docs.columns
            docs = result.checkpoint()
        ids[name] = sorted(r.doc_id for r in result.collect())
        if name == "drop_repeated_lines":
            kept = {r.doc_id: r for r in docs.collect()}
            assert kept[1].text == texts[1] and kept[2].text == texts[2].split("\n")[1]
            assert kept[2].n_chars == len(kept[2].text) and kept[2].lang == "aa"
    assert ids == {
        "identify_language": [1, 2, 5, 7, 8], "drop_repeated_lines": [1, 2, 5, 7, 8],
        "drop_near_duplicates": [1, 2, 5, 7], "drop_contaminated": [1, 2, 7], "encode": [1, 2, 7]}
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [1, 2, 7]
