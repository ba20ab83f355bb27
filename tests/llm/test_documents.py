import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, split

from sigwin.llm import documents as keyed
from sigwin.runtime import materialize_as_parquet
from tests.llm.corpus import make_documents_df


def test_join_above_broadcast_threshold_does_not_shuffle_unused_text(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 100)
    docs_df = materialize_as_parquet(
        make_documents_df(
            spark, [(1, "a"), (1, "a"), (1, "bb"), (None, "ccc"), (0, "ccc"), (2, None)]
        ),
        "docs",
    )
    scores_df = docs_df.filter("length(text) > 1").select(
        keyed.document_key().alias("document"), expr("doc_id + 5 AS score")
    )
    joined_df = keyed.join_by_document_key(docs_df, scores_df)
    assert joined_df.columns == docs_df.columns
    assert sorted(joined_df.select("text", "score").dropna().collect()) == [
        ("bb", 6),
        ("ccc", 5),
    ]
    joined_df.select("doc_id", "score").explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert len(shuffle_inputs) == 2 and "text" not in "".join(shuffle_inputs)


def test_hot_key_uses_skew_join_above_broadcast_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 100)
    skew_session = spark.newSession()
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skew_session.conf.set("spark.sql.shuffle.partitions", "64")
    ids_df = skew_session.range(60_000, numPartitions=8)
    positions_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS place"
    )
    first_positions_df = keyed.prepare_join_side(
        positions_df.groupBy("key").agg(F.min("place").alias("first"))
    )
    duplicates_df = positions_df.join(first_positions_df, "key").filter(
        "place != first"
    )
    assert len(duplicates_df.collect()) == 55_000
    duplicates_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_explode_prunes_text_column_and_evaluates_array_once(spark, capsys):
    docs_df = materialize_as_parquet(
        make_documents_df(spark, [(1, "a b"), (None, "c"), (2, None)]), "docs"
    )
    exploded_df = keyed.explode_with_document_key(
        docs_df, split("text", " "), owner=col("score")
    )
    rows = exploded_df.select(
        "found", "place", "owner", keyed.extract_doc_id(col("document"))
    ).collect()
    assert sorted(rows) == [
        ("a", 0, "extra", 1),
        ("b", 1, "extra", 1),
        ("c", 0, "extra", None),
    ]
    exploded_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "text" not in re.search(r"\) Generate.*\nInput (.*)", plan)[1]
        and plan.count("split(") == 1
    )
