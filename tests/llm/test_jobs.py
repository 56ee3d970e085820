"""Ready-made corpus jobs on tables with nulls and repeated rows, against plain computations."""

import os
from zlib import crc32

from rows import as_dict
from test_alignment import expected as aligned
from test_importance import expected as drawn

from canopy.llm import jobs
from canopy.llm.staging import staging_folder


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_target_like_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = sorted(table(spark, folder, "documents").select("doc_id", "text").collect())
    texts = {r.doc_id: r.text for r in rows}
    target = [r.text for r in table(spark, folder, "benchmark").select("text").collect()]
    wanted = drawn(texts, target, 25, 20)
    found = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in jobs.target_like_documents(spark, folder).collect()}
    assert found == wanted


def test_document_languages(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found, right = as_dict(jobs.document_languages(spark, folder)), []
    for row in table(spark, folder, "documents").collect():
        held_out = crc32(str(row.doc_id).encode()) % 5 == 0
        assert found[row.doc_id].held_out == held_out
        if held_out and row.lang and row.text:
            right.append(found[row.doc_id].lang_pred == row.lang)
    assert sum(right) / len(right) > 0.97


def test_aligned_tokens(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = table(spark, folder, "documents").select("doc_id", "text").where("text is null or length(text) < 3000").collect()
    short = staging_folder(spark, "short")
    spark.createDataFrame(rows).write.parquet(f"{short}/documents.parquet")
    found = as_dict(jobs.aligned_tokens(spark, short))
    for row, wanted in zip(rows, aligned([r.text for r in rows]), strict=True):
        own = found[row.doc_id]
        assert (own.n_a, own.n_b, own.n_groups, own.n_links, own.n_best, own.count_sum, own.groups_sha256) == (*wanted[:6], wanted[7])
