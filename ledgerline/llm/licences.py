"""Licence notices found by a trained classifier, with DataFrame and ML functions only.

Paragraphs are cut into statements, which become sparse word n-grams.  A multinomial logistic regression
gives each one a licence family, "unknown" (a notice of some other licence) or "none".  It is trained here:
on the licences' own wording, on notices put together from usual phrasings and names, and on ordinary
sentences that use the same words.  A family counts only if its probability clears a limit calibrated on
held-back notices, those of other licences among them, and if the statement holds most word pairs of one of the
family's templates.  What looks like a notice but fails either test is unknown.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"
#: How notices name each family.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0"],
    "MIT": ["MIT License", "MIT license terms", "Expat (MIT) license"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License", "GNU GPL version 2", "GPLv3", "GPL-3.0"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL version 2.1", "LGPL-2.1"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL version 3", "AGPL-3.0"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD license", "BSD-3-Clause"],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC-BY-4.0"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 License", "CC-BY-SA-3.0"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 License", "CC-BY-NC-4.0"],
}
#: Sentences of the licences and of the notices that they ask for.
WORDING = {
    "Apache-2.0": [
        "you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS',
    ],
    "MIT": [
        # Never the name alone: in German, "mit" is one of the most frequent words.
        "SPDX-License-Identifier: MIT", "Licensed under MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "GPL": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "LGPL": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
#: Licences outside the families: their notices teach the classifier what is unknown.
OTHER_NAMES = [
    "Artistic License 2.0", "Boost Software License 1.0", "zlib License", "Academic Free License v3.0", "Open Software License 3.0",
    "European Union Public Licence 1.2", "Python Software Foundation License", "Common Public License 1.0", "vendor's commercial license",
    "Microsoft Public License", "SIL Open Font License 1.1", "PostgreSQL License",
]
#: Phrases around the name in notices.
NOTICES = [
    "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.",
    "This file is distributed under the terms of the {}.", "You may use this software under the {}.",
    "SPDX-License-Identifier: {}", "The source code is available under the {}; see the LICENSE file for details.",
    "Copyright the authors. All contributions fall under the {} license.",
]
#: Ordinary sentences with words of licence notices.
OTHERS = [
    "The driver showed a valid license to the officer.", "The general public was invited to the museum.",
    "The apache helicopter landed near the river.", "Students at MIT presented their work on robots.",
    "A fishing license is required in this area.", "The creative team released a new version today.",
    "The commons voted on the public budget.", "She released the source of the rumour.", "The terms of the contract were fair.",
    "His medical license was renewed under the new rules.", "Version 2.0 of the report is available.",
    "Attribution of the painting is uncertain.", "We moved the file to another folder.", "Mozilla and other firms joined the meeting.",
    "Software sales rose in the last quarter.", "GNU are large animals that live in herds.", "The work is hard and the pay is low.",
    "He lost his driving license.", "The bar lost its license after the complaint.", "Permission to enter was granted by the mayor.",
    "The license plate was stolen.", "A licensed doctor must sign the form.", "They asked the owner for permission to use the hall.",
    "The city issued the restaurant a license to sell wine.", "The new law will redistribute the land.",
    "Sie kam mit der License ihres Bruders an.", "Die Firma gab die License mit dem Vertrag ab.",
]
#: Every notice to be found holds one of these; texts without them are not classified.
SIGNS = r"(?i)\b(?:licen[cs]|permission|redistribut|[al]?gpl|mpl-|apache|mozilla|bsd|cc.by|creative commons)"
#: Statements end at blank lines, after sentences, and before lines that open a notice.  Signs of comments are skipped.
BREAKS = (
    r"\n[\s*#/]*\n|(?<=[.!?;])[ \t\r]*\n|(?<=[\p{L}\d)][.!?;])[\s*#/]+(?=\p{Lu})"
    r"|\n(?=[\s*#/]*(?:SPDX-|Licen[cs]ed under|Released under|This \w+ is ))"
)
#: Share of a template's word pairs that a statement must hold.
CONFIRMED = 0.8
_WORD = r"[a-z0-9][a-z0-9.+-]*[a-z0-9]|[a-z0-9]"


def pairs_of(template: str) -> list[str]:
    """The distinct word pairs of a template, or its only word."""
    words = re.findall(_WORD, template.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:]))) or words


def _with_grams(statements: DataFrame) -> DataFrame:
    """Add ``grams``, the distinct words and word pairs of ``statement``."""
    words = statements.withColumn("words", F.regexp_extract_all(F.lower("statement"), F.lit(_WORD), F.lit(0)))
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(words)
    return pairs.withColumn("grams", F.array_distinct(F.concat("words", "pairs"))).drop("words", "pairs")


def train(spark: SparkSession) -> tuple[PipelineModel, dict[str, float]]:
    """The classifier, and for each family the probability from which it is believed.

    That limit lies between the least probability of the family's held-back notices and the highest one that
    notices of held-back other licences reach for it.
    """
    rows = [(f, n.format(name), i % 4 == 3) for f, names in NAMES.items() for i, n in enumerate(["{}", *NOTICES]) for name in names]
    rows += [(f, text, False) for f, texts in WORDING.items() for text in texts for _ in range(4)]
    rows += [(UNKNOWN, n.format(name), i % 3 == 2) for i, name in enumerate(OTHER_NAMES) for n in NOTICES]
    rows += [(NONE, text, False) for text in OTHERS for _ in range(6)]
    # A few hundred short rows: one partition spares every step of the fit a round over many tasks.
    table = _with_grams(spark.createDataFrame(rows, "family string, statement string, held_back boolean").coalesce(1))
    model = Pipeline(stages=[
        # N-grams outside the training texts are ignored, so prose around a notice adds nothing.
        CountVectorizer(inputCol="grams", outputCol="features", binary=True),
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(regParam=1e-3, maxIter=60, probabilityCol="probability"),
    ]).fit(table.where("not held_back"))
    own = F.when(F.col("family") == F.col("named"), F.col("probability"))
    foreign = F.when(F.col("family") == UNKNOWN, F.col("probability"))
    seen = classified(table.where("held_back"), model).groupBy("named").agg(F.min(own).alias("own"), F.max(foreign).alias("foreign")).collect()
    return model, {r.named: (r.own + min(r.own, r.foreign or 0.0)) / 2 for r in seen if r.own is not None}


def classified(statements: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``named``, the likeliest class, and its ``probability``."""
    vectors, classes, regression = model.stages
    scored = regression.transform(vectors.transform(statements))
    named = F.get(F.lit(list(classes.labels)), F.col("prediction").cast("int"))
    return scored.select(*statements.columns, named.alias("named"), F.array_max(vector_to_array("probability")).alias("probability"))


def find_licences(docs: DataFrame) -> DataFrame:
    """The licence notices of every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.  Notices may run over several
    lines.  Returns one row per document: ``doc_id``, ``n_notices`` (statements recognised), ``families``
    (distinct, in order), ``unknown`` (statements that read like a notice but fit no family with enough
    certainty) and ``least_probability`` of the notices.  Null, empty and blank texts have none.
    """
    model, least = train(docs.sparkSession)
    statements = (
        docs.where(F.col("text").rlike(SIGNS)).select("doc_id", F.explode(F.split("text", BREAKS)).alias("statement"))
        .where(F.col("statement").rlike(SIGNS))
    )
    found = classified(_with_grams(statements), model).where(F.col("named") != NONE)
    templates = F.create_map(*[
        part for f, names in NAMES.items() for part in (F.lit(f), F.array(*[F.lit(pairs_of(t)) for t in names + WORDING.get(f, [])]))
    ])
    limits = F.create_map(*[part for f in NAMES for part in (F.lit(f), F.lit(least.get(f, 0.5)))])
    fits = F.exists(F.try_element_at(templates, "named"), lambda t: F.size(F.array_intersect("grams", t)) >= CONFIRMED * F.size(t))
    sure = F.coalesce(fits & (F.col("probability") >= F.try_element_at(limits, "named")), F.lit(False))
    notices = found.withColumn("sure", sure).groupBy("doc_id").agg(
        F.count_if("sure").alias("n_notices"), F.array_sort(F.collect_set(F.when(F.col("sure"), F.col("named")))).alias("families"),
        F.count_if(~F.col("sure")).alias("unknown"), F.min(F.when(F.col("sure"), F.col("probability"))).alias("least_probability"),
    )
    none = F.lit(0).cast("long")
    return docs.select("doc_id").join(notices, "doc_id", "left").select(
        "doc_id", F.coalesce("n_notices", none).alias("n_notices"), F.coalesce("families", F.array().cast("array<string>")).alias("families"),
        F.coalesce("unknown", none).alias("unknown"), "least_probability",
    )
