import pytest

from rostersnap.llm import licences

# Made-up notices and sentences, none of them among those the model learns from.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\");", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["My tool is released under the MIT License.", "# SPDX-License-Identifier: MIT"],
    "gpl": ["You may copy it under the terms of the GNU General Public License."],
    "lgpl": ["See the GNU Lesser General Public License for details."],
    "agpl": ["It is covered by the GNU Affero General Public License."],
    "boost": ["Distributed under the Boost Software License, Version 1.0."],
}
MENTIONS = [
    "Her license to practise was suspended for a year.",
    "The public may use the library with permission of the school.",
    "A software license is a contract between two parties.",
    "Copyright 2020 by the authors.",
    "SPDX-License-Identifier: Zlib",
]


@pytest.fixture(scope="module")
def model(spark, data_root):
    return licences.train(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))


def test_held_out_notices_and_mentions(spark, model):
    texts = [(t, f) for f, ts in NOTICES.items() for t in ts] + [(t, None) for t in MENTIONS]
    docs = spark.createDataFrame([(i, f"Some text.\n{t}", "x") for i, (t, _) in enumerate(texts)], "doc_id long, text string, best string")
    found = {r["doc_id"]: r["family"] for r in licences.find_licences(docs, model).collect()}
    assert {t: found.get(i) for i, (t, _) in enumerate(texts)} == dict(texts)


def test_calibration_rises_with_the_lead(model):
    assert model.slope > 0


def test_tables_without_text(spark, model):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, " \n ")], "doc_id long, text string")
    assert licences.find_licences(docs, model).count() == licences.find_licences(docs.limit(0)).count() == 0
