"""Finding licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over word uni- and bigrams names the licence family
of a paragraph.  Its confidence is calibrated on notices of no known family: whatever is
not surer than the surest of those is unknown.  A named family is confirmed by comparing
the paragraph with the family's own notices.  Licence texts and file headers, which wrap
over lines, are found by comparing whole blocks of lines with them.  Everything runs in DataFrame functions and
Spark's own learning library.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.common import column, without_clashes

NONE, UNKNOWN = "none", "unknown"

# Usual notices of each family, as projects write them.
NOTICES = {
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License", "Licensed under the MIT license", "SPDX-License-Identifier: MIT"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0", "This software is distributed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GNU General Public License version 3 or later", "Licensed under the GPL version 3", "SPDX-License-Identifier: GPL-3.0-only"],
    "bsd": ["Released under the BSD License.", "Licensed under the BSD 3-Clause License", "Distributed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl-2.0": ["Licensed under the Mozilla Public License, version 2.0.", "Released under the Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Released under CC BY 4.0"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Released under CC BY-NC 4.0"],
}
# Paragraphs of licence texts and standard file headers: family, word pairs that tell it from
# its relatives, text.  Those of no family only go with another paragraph that names one.
TEXTS = [
    ("mit", [], "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    (NONE, [], "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    (NONE, [], "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("apache-2.0", ["apache license", "version 2.0"], "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    (NONE, ["apache org"], "http://www.apache.org/licenses/LICENSE-2.0"),
    (NONE, [], "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("gpl-3.0", ["gnu general", "version 3"], "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    (NONE, [], "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."),
    (NONE, [], "You should have received a copy of the GNU General Public License along with this program. If not, see https://www.gnu.org/licenses/."),
    ("bsd", [], "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    (NONE, [], "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    (NONE, [], "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    (NONE, [], "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    (NONE, [], "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"),
    ("mpl-2.0", ["mozilla public", "2.0"], "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("cc-by-4.0", ["attribution 4.0"], "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/"),
    ("cc-by-nc-4.0", ["noncommercial 4.0"], "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-nc/4.0/"),
]
# Each of these texts has one of these words; other blocks of lines are not compared.
TEXT_SIGNAL = "(?i)hereby|substantial|warrant|compliance|apache|redistribut|received|endorse|mozilla|creativecommons"
# Lines that are empty but for comment marks part blocks.
BLANK = "\\n[^\\p{L}\\p{N}\\n]*\\n"
# Sentences, made up for training, that speak of licences but grant none that is known.
OTHER = {
    UNKNOWN: ["All rights reserved.", "Copyright by the authors. All rights reserved.", "Licensed under the terms of the evaluation agreement.", "Released under a custom license."],
    NONE: ["She has a driving license.", "The license of the pub was renewed last year.", "He asked for permission to leave.", "The software version is new.", "This work is free.", "Public transport is general."],
}
# Notices and sentences kept out of training, to calibrate against.
CALIBRATION = ["Licensed under the Example Public License, version 7.", "Distributed under the vendor license.", "Copyright owned by the publisher.", "A fishing license is required.", "This work needs a permission."]
# A notice speaks of a licence, a copyright or a permission; no other paragraph is looked at.
SIGNAL = "(?i)licen[cs]e|copyright|rights reserved|permission|CC BY|redistribution"


def grams(text: Column) -> Column:
    """Distinct words, lower-cased, and pairs of neighbouring words."""
    words = F.regexp_extract_all(F.lower(text), F.lit("[a-z]+|[0-9]+(?:[.][0-9]+)*"), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.contains(" "))))


def literal_rows(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """A table of (family, notice) made by SQL functions alone."""
    pairs = F.array(*(F.struct(F.lit(a).alias("family"), F.lit(b).alias("notice")) for a, b in rows))
    return spark.range(1).select(F.inline(pairs)).coalesce(1)


def notice_templates(spark: SparkSession) -> Column:
    """A constant map from each known family to the words and word pairs of its notices."""
    rows = literal_rows(spark, [(family, notice) for family, found in NOTICES.items() for notice in found])
    by_family: dict[str, list[Column]] = {}
    for row in rows.select("family", grams(F.col("notice")).alias("grams")).collect():
        by_family.setdefault(row["family"], []).append(F.array(*map(F.lit, row["grams"])))
    return F.create_map(*(x for family, found in by_family.items() for x in (F.lit(family), F.array(*found))))


def text_templates(spark: SparkSession) -> Column:
    """A constant array of the licence texts' families, telling pairs, and words and word pairs."""
    made = {r["notice"]: r["grams"] for r in literal_rows(spark, [(f, t) for f, _, t in TEXTS]).select("notice", grams(F.col("notice")).alias("grams")).collect()}
    words = lambda found: F.array(*map(F.lit, found)).cast("array<string>")
    return F.array(*(F.struct(F.lit(f).alias("family"), words(telling).alias("telling"), words(made[t]).alias("grams")) for f, telling, t in TEXTS))


def train_classifier(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The fitted model, its families in order, and the calibrated probability to exceed."""
    rows = [(family, notice) for group in (NOTICES, OTHER) for family, notices in group.items() for notice in notices]
    training = literal_rows(spark, rows).withColumn("grams", grams(F.col("notice"))).cache()
    steps = [
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        CountVectorizer(inputCol="grams", outputCol="features", binary=True),
        LogisticRegression(family="multinomial", regParam=0.003, maxIter=100),
    ]
    model = Pipeline(stages=steps).fit(training)
    training.unpersist()
    families = list(model.stages[0].labels)
    known = F.array(*(F.lit(family in NOTICES) for family in families))
    others = literal_rows(spark, [(UNKNOWN, notice) for notice in CALIBRATION]).withColumn("grams", grams(F.col("notice")))
    scored = model.transform(others).select(F.zip_with(vector_to_array("probability"), known, lambda p, k: F.when(k, p).otherwise(0.0)).alias("p"))
    surest = scored.agg(F.max(F.array_max("p"))).first()[0]
    return model, families, max(0.5, surest)


def find_licenses(spark: SparkSession, documents: DataFrame, text: str = "text", keep=None, likeness: float = 0.8) -> DataFrame:
    """Add the licences that each document's paragraphs declare to ``documents``, or to its columns ``keep``.

    A paragraph is a line, or a block of lines without a blank one between them if it holds a
    licence text or file header.  ``licenses`` lists the distinct families found, sorted and
    comma-joined, ``unknown`` for notices of no known or confirmed family; ``n_notices``
    counts the notices and ``confidence`` is the highest probability among them (for
    licence texts the share of the text that is there), null without any.  A family is confirmed if the paragraph has at least the share
    ``likeness`` of the words and word pairs of one of its notices; a notice that is there in
    full counts whatever the classifier says.  Null or empty texts have no notices; repeated
    rows are judged each; an input column with such a name is replaced.
    """
    model, families, least = train_classifier(spark)
    kept = without_clashes(documents.columns if keep is None else keep, ["licenses", "n_notices", "confidence"])
    rows = documents.select(
        F.struct(*(column(c) for c in kept)).alias("document"),
        F.when(column(text).rlike(SIGNAL), F.filter(F.split(column(text), BLANK), lambda b: b.rlike(SIGNAL))).alias("blocks"),
    )
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    blocks = rows.select("row", "document", F.explode_outer("blocks").alias("block"))
    blocks = blocks.withColumn("grams", F.when(F.col("block").rlike(TEXT_SIGNAL), grams(F.col("block"))))

    def compared(t: Column) -> Column:
        share = F.size(F.array_intersect(t["grams"], F.col("grams"))) / F.size(t["grams"])
        return F.when((share >= likeness) & (F.size(F.array_except(t["telling"], F.col("grams"))) == 0), F.struct(share.alias("share"), t["family"].alias("family")))

    texts = F.when(F.col("grams").isNotNull(), F.filter(F.transform(text_templates(spark), compared), lambda t: t.isNotNull()))
    blocks = blocks.select("row", "document", "block", texts.alias("texts"))
    lines = F.filter(F.split("block", "\n"), lambda p: p.rlike(SIGNAL))
    paragraphs = blocks.select("row", "document", "texts", F.posexplode_outer(lines).alias("place", "paragraph"))
    judged = model.transform(paragraphs.withColumn("grams", F.coalesce(grams(F.col("paragraph")), F.array().cast("array<string>"))).withColumn("family", F.lit(NONE)))

    templates = notice_templates(spark)
    named = F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1)
    alike = F.exists(templates[F.col("named")], lambda t: F.size(F.array_intersect(t, F.col("grams"))) >= likeness * F.size(t))
    sure = F.array_max(vector_to_array("probability"))
    entire = F.array_distinct(F.flatten(F.array(*(
        F.when(F.exists(templates[family], lambda t: F.size(F.array_except(t, F.col("grams"))) == 0), F.array(F.lit(family))).otherwise(F.array().cast("array<string>"))
        for family in NOTICES
    ))))
    judged = judged.select("row", "document", "texts", "place", "paragraph", "grams", named.alias("named"), sure.alias("sure"))
    license_name = F.when(F.col("named") == NONE, F.array().cast("array<string>")).when(alike & (F.col("sure") > least), F.array("named")).otherwise(F.array(F.lit(UNKNOWN)))
    judged = judged.select("row", "document", "texts", "place", "sure", F.when(F.col("paragraph").isNotNull(), F.when(F.size(entire) > 0, entire).otherwise(license_name)).alias("licenses"))
    # What the lines of a licence text say about it is said once, by the text.
    of_texts = F.transform(F.filter("texts", lambda t: t["family"] != NONE), lambda t: t["family"])
    nothing = F.array().cast("array<string>")
    own = F.when(F.size("texts") > 0, F.array_except("licenses", F.array_append(of_texts, F.lit(UNKNOWN)))).otherwise(F.col("licenses"))
    first = F.coalesce("place", F.lit(0)) == 0
    found = judged.select(
        "row", "document", F.coalesce(own, nothing).alias("own"), F.coalesce(F.when(first, F.array_distinct(of_texts)), nothing).alias("whole"), "sure",
        F.array_max(F.transform(F.filter("texts", lambda t: t["family"] != NONE), lambda t: t["share"])).alias("share"),
    )
    by_row = found.groupBy("row").agg(
        F.first("document").alias("document"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.concat("own", "whole"))))), ",").alias("licenses"),
        F.sum(F.size("own") + F.size("whole")).alias("n_notices"),
        F.max(F.greatest(F.when(F.size("own") > 0, F.col("sure")), "share")).alias("confidence"),
    )
    return by_row.select("document.*", "licenses", "n_notices", "confidence")
