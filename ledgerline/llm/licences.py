"""Licence notices in documents, found by a trained sentence classifier.

Sentences become sparse vectors of their words and word pairs. A multinomial logistic
regression tells licence families, notices of other families and ordinary text apart. It learns
from parts of the families' own texts, from their names in common phrases, and from a bounded
sample of the corpus. A quarter of all that is held out: on it the probabilities are calibrated, and
the limits set from which a sentence is a notice and its family certain.

Each notice is then compared with the families' templates, which are their names and texts. It has every
family whose name stands in it. Without a name it has the classifier's family, if that is certain and one of
the family's templates shares most words and word pairs with it. Any other notice is ``unknown``.

Defined results: documents without a notice, or with a null or empty text, have an empty list;
repeated rows are scanned alike; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize

#: Names of each family.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0 license", "Apache Software License"],
    "mit": ["MIT License", "MIT licence", "MIT", "Expat License", "MIT/X11 license"],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "New BSD License", "Simplified BSD License"],
    "gpl": ["GNU General Public License", "GNU General Public License, version 2", "GNU General Public License v3.0", "GNU GPL", "GPL-3.0-or-later", "GPLv2", "GPLv3", "GPL", "GPL-2.0", "GPL-3.0"],
    "lgpl": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "GNU Library General Public License", "GNU LGPL", "LGPL-2.1", "LGPLv3", "LGPL"],
    "agpl": ["GNU Affero General Public License", "GNU Affero General Public License, version 3", "GNU AGPL", "AGPL-3.0", "AGPLv3", "AGPL"],
    "mpl": ["Mozilla Public License", "Mozilla Public License, version 2.0", "Mozilla Public License 1.1", "MPL 2.0", "MPL-2.0", "MPL"],
    "epl": ["Eclipse Public License", "Eclipse Public License, version 2.0", "Eclipse Public License v1.0", "EPL-2.0", "EPL 1.0"],
    "isc": ["ISC License", "ISC licence", "ISC"],
    "zlib": ["zlib License", "zlib/libpng License", "Zlib"],
    "boost": ["Boost Software License", "Boost Software License, Version 1.0", "BSL-1.0"],
    "unlicense": ["Unlicense", "The Unlicense"],
    "cc0": ["CC0", "CC0 1.0 Universal", "CC0-1.0", "Creative Commons Zero", "Creative Commons CC0 public domain dedication"],
    "cc-by": ["CC BY 4.0", "CC BY 3.0", "CC-BY", "Creative Commons Attribution License", "Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["CC BY-SA 4.0", "CC BY-SA 3.0", "CC-BY-SA", "Creative Commons Attribution-ShareAlike License", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["CC BY-NC 4.0", "CC BY-NC 3.0", "CC-BY-NC", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial License",
                 "Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License"],
    "cc-by-nd": ["CC BY-ND 4.0", "CC BY-ND 3.0", "CC-BY-ND", "Creative Commons Attribution-NoDerivatives License", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
#: Names of other families; they teach what a notice is, whatever its family.
OTHER_NAMES = [
    "Artistic License 2.0", "Academic Free License", "Open Software License 3.0", "Common Development and Distribution License", "European Union Public Licence",
    "SIL Open Font License", "Python Software Foundation License", "Microsoft Public License", "Q Public License", "PostgreSQL License", "Sleepycat License",
    "PHP License", "Vim License", "NTP License", "Zope Public License", "Ruby License", "Business Source License", "Elastic License", "Server Side Public License",
    "Open Database License", "Community License Agreement", "End User License Agreement", "Intel Open Source License", "Common Public License", "Sun Public License",
    "NASA Open Source Agreement", "Beerware License", "Design Science License", "Free Art License", "OpenSSL License", "CeCILL License", "Nokia Open Source License",
]
PHRASES = [
    "{}", "License: {}", "SPDX-License-Identifier: {}", "This project is available under the {}", "This file is distributed under the terms of the {}",
    "licensed under {}", "The work is licensed under a {}", "The text was released under {}", "You may use the code under the {}", "Its use is subject to the {}",
    "The source is published under the {} and can be copied", "It is covered by the {}, see the file for details",
]
#: Passages of the families' own texts.
TEXTS = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
You should have received a copy of the GNU General Public License along with this program.""",
    "lgpl": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.
You should have received a copy of the GNU Lesser General Public License along with this library.""",
    "agpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
You should have received a copy of the GNU Affero General Public License along with this program.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "epl": """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    "zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
The origin of this software must not be misrepresented; you must not claim that you wrote the original software.""",
    "boost": """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)""",
    "unlicense": """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    "cc0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.""",
    "reserved": """All rights reserved.
All rights reserved worldwide.
Copyright 2024 the authors, all rights reserved.
Copyright (c) 2019 by the publisher. All rights are reserved.
No part of this publication may be reproduced, distributed, or transmitted in any form or by any means, without the prior written permission of the publisher.
Unauthorized copying of this file, via any medium, is strictly prohibited.""",
    "unknown": """Permission is granted to use this work for private study only.
You may copy and share this material for teaching, provided that the source is named.
Use of this software is governed by the license agreement that came with it.
This material may be used under the terms of its license.
The licensee may not sublicense, rent or lease the licensed software to third parties.
By installing the product you accept the terms of this license agreement.
Free for personal use; a commercial license is required for any other use.""",
    # Ordinary sentences with words that notices use.
    "none": """She lost her driving license on the way home.
The city council granted a license to the new restaurant.
Civil rights were the subject of the debate.
He asked his mother for permission to leave the table.
The right to vote was extended to all citizens.
The court ruled that copyright law applies to photographs.
The software runs on most computers and is easy to use.
The two versions of the story differ in the end.
The public was free to enter the gardens on any day.
The conditions of the road were bad and the work was slow.
License
Copyright
Rights and duties of the members""",
}
ORDINARY, UNKNOWN = "none", "unknown"
FAMILIES = [ORDINARY, UNKNOWN, *NAMES, "reserved"]
#: Documents of the sample, and sentences taken from each.
SAMPLE, SENTENCES = 2000, 12
#: Weight of all ordinary sentences against all notices in training, whatever the size of the corpus.
BALANCE = 10
#: Share of held-out ordinary sentences that the limit for notices keeps out.
QUIET = 0.9995
#: Least probability of a notice: they are far rarer in documents than among the taught sentences.
LEAST = 0.95
#: Share of the words and word pairs of a notice or of a template, whichever has fewer, that both must hold.
SHARED = 0.7
#: Words of a part of a licence text, as on a wrapped line.
LINE = 12
#: Words and word pairs known at most. A hash instead would give rare words the weights of notices.
FEATURES = 1 << 14
WORDS = "filter(split(lower(sentence), '[^\\\\p{L}\\\\p{N}]+'), w -> w <> '')"
CUT = "split(text, '(?<=[.!?])[ \\\\t]+|[\\\\r\\\\n]+')"


class Scanner(NamedTuple):
    """The known words and pairs, the classifier, the power that calibrates its probabilities, and the limits for notices and for certain families."""

    known: CountVectorizerModel
    model: LogisticRegressionModel
    power: float
    notice: float
    certain: float


def taught_sentences() -> list[tuple[str, str, bool]]:
    """Family, sentence and whether it is held out."""
    rows = []
    for family, names in [*NAMES.items(), (UNKNOWN, OTHER_NAMES)]:
        for k, name in enumerate(names):
            # Other families are held out by name, so that the limits are set on names never seen.
            rows += [(family, phrase.format(name), k % 4 == 3 if family == UNKNOWN else (k + j) % 4 == 3) for j, phrase in enumerate(PHRASES)]
    for family, text in TEXTS.items():
        for line in text.split("\n"):
            words = line.split()
            rows.append((family, line, False))
            rows += [(family, " ".join(words[at:at + LINE]), at // 4 % 4 == 3) for at in range(0, len(words) - LINE + 1, 4)]
    return rows


def _grams(sentences: DataFrame) -> DataFrame:
    grams = "concat(words, transform(slice(words, 2, greatest(size(words) - 1, 0)), (w, i) -> concat(words[i], ' ', w)))"
    return sentences.withColumn("words", F.expr(WORDS)).withColumn("grams", F.expr(grams)).drop("words")


def _templates(spark: SparkSession) -> DataFrame:
    """Per family, the words and word pairs of each of its names and of each line of its texts."""
    lines = [(family, name) for family, names in NAMES.items() for name in names]
    lines += [(family, line) for family, text in TEXTS.items() for line in text.split("\n")]
    return _grams(spark.createDataFrame(lines, "family string, sentence string")).groupBy("family").agg(
        F.collect_list(F.array_distinct("grams")).alias("templates"))


def _name_words() -> list[tuple[str, str]]:
    """Family and words of each name. Names of one word keep their capitals, as some are words of other languages."""
    split = [(family, re.findall("[A-Za-z0-9]+", name)) for family, names in NAMES.items() for name in names]
    return [(family, " ".join(words).lower() if len(words) > 1 else words[0]) for family, words in split]


def bare_name() -> Column:
    """Whether the sentence is nothing but a name of several words, with "only" or "or later" behind it or not."""
    names = {words + end for _, words in _name_words() if " " in words for end in ("", " only", " or later")}
    return (F.length("sentence") <= 2 * max(map(len, names))) & F.array_join(F.expr(WORDS), " ").isin(sorted(names))


def names_standing() -> Column:
    """The families whose names stand in the sentence; "CC BY" within "CC BY-SA" doesn't count."""
    names = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(f" {words} ").alias("words")) for family, words in _name_words()])
    cased = WORDS.replace("lower(sentence)", "sentence")
    # As the one element of an array, the words are found once, not once for each name.
    both = F.expr(f"array(concat(' ', array_join({WORDS}, ' '), ' | ', array_join({cased}, ' '), ' '))")
    standing = F.transform(both, lambda words: F.filter(names, lambda name: F.contains(words, name["words"])))
    return F.flatten(F.transform(standing, lambda found: F.array_distinct(F.transform(F.filter(found, lambda x: ~F.exists(
        found, lambda y: (y["family"] != x["family"]) & (y["words"] != x["words"]) & F.contains(y["words"], x["words"]))), lambda x: x["family"]))))


def sample_ordinary(docs: DataFrame) -> DataFrame:
    """Sentences from any place of about ``SAMPLE`` documents, evenly spread by a hash of the id."""
    chance = "pmod(xxhash64(doc_id, 'licence sample'), 1000000007) / 1000000007"
    spread = f"slice(array_sort(transform(filter({CUT}, s -> s <> ''), s -> struct(xxhash64(s, doc_id) as place, s as sentence))), 1, {SENTENCES})"
    return (docs.where("text is not null").where(f"{chance} < {SAMPLE} / {max(docs.count(), 1)}")
            .select(F.expr(f"inline({spread})")).where("not lower(sentence) rlike 'licen|rights|permi|copyright'")
            .selectExpr(f"'{ORDINARY}' as family", "sentence", "pmod(place, 4) = 3 as held_out"))


def learn(docs: DataFrame) -> Scanner:
    """Train on three quarters of the sentences; calibrate and set the limits on the others."""
    taught = docs.sparkSession.createDataFrame(taught_sentences(), "family string, sentence string, held_out boolean")
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("double") - 1
    rows = materialize(sample_ordinary(docs).union(taught), "notices").coalesce(1).withColumn("label", label)
    grams = _grams(rows).cache()
    known = CountVectorizer(inputCol="grams", outputCol="features", vocabSize=FEATURES, minDF=2, binary=True).fit(grams.where("not held_out"))
    ordinary, notices = (max(grams.where(side).count(), 1) for side in ("label = 0", "label > 0"))
    vectors = known.transform(grams).drop("grams", "sentence").withColumn("weight", F.expr(f"if(label = 0, {BALANCE * notices / ordinary}D, 1D)")).cache()
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, weightCol="weight").fit(vectors.where("not held_out"))
    held = model.transform(vectors.where("held_out")).select("label", vector_to_array("probability").alias("p")).collect()  # bounded by the sample
    vectors.unpersist()
    grams.unpersist()
    labels, chances = np.array([int(row.label) for row in held]), np.maximum([row.p for row in held], 1e-300)

    def calibrated(power: float) -> np.ndarray:
        raised = chances ** power
        return raised / raised.sum(1, keepdims=True)

    power = min(np.linspace(0.2, 2, 37), key=lambda x: -np.log(calibrated(x)[np.arange(len(labels)), labels] + 1e-12).mean())
    chances = calibrated(power)
    ordinary = 1 - chances[labels == 0, 0]
    notice = max(LEAST, float(np.quantile(ordinary, QUIET))) if len(ordinary) else LEAST
    labels, chances = labels[labels > 0], chances[labels > 0]
    best, surest = chances[:, 2:].argmax(1) + 2, chances[:, 2:].max(1)
    cuts = np.linspace(0.2, 0.95, 76)
    right = np.array([np.where(surest >= cut, best == labels, labels == 1).sum() for cut in cuts])
    return Scanner(known, model, float(power), min(notice, 0.999), float(np.median(cuts[right == right.max()])))


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licences, probability``: the families found and the probability of the surest notice."""
    scanner = learn(docs)
    sentences = docs.select("doc_id", F.explode(F.expr(CUT)).alias("sentence")).where("sentence <> ''").withColumn("bare", bare_name())
    # The row number keeps the filter above the vectors; pushed below them, it would split a sentence again for each of its words.
    scored = (scanner.model.transform(scanner.known.transform(_grams(sentences))).withColumn("row", F.monotonically_increasing_id())
              .where("(prediction > 0 or bare) and row >= 0")
              .select("doc_id", "sentence", "bare", "grams", F.transform(vector_to_array("probability"), lambda p: F.pow(p, F.lit(scanner.power))).alias("raised"))
              .withColumn("total", F.expr("aggregate(raised, 0D, (a, p) -> a + p)"))
              .selectExpr("doc_id", "sentence", "bare", "grams", "1 - raised[0] / total as probability", f"slice(raised, 3, {len(FAMILIES) - 2}) as known", "total"))
    # Stored, as they are few and each is read several times below.
    notices = materialize(scored.where(f"probability >= {scanner.notice} or bare"), "found-notices").withColumn("named", names_standing())
    likely = F.element_at(F.array(*map(F.lit, FAMILIES[2:])), F.expr("int(array_position(known, array_max(known)))"))
    alike = f"exists(templates, t -> size(array_intersect(t, grams)) >= {SHARED} * least(size(t), size(array_distinct(grams))))"
    compared = notices.withColumn("family", likely).join(F.broadcast(_templates(docs.sparkSession)), "family", "left").withColumn("families", F.expr(
        f"case when size(named) > 0 then named when array_max(known) / total >= {scanner.certain} and {alike} then array(family) else array('{UNKNOWN}') end"))
    found = (compared.select("doc_id", "probability", F.explode("families").alias("family"))
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("family")).alias("licences"), F.max("probability").alias("probability")))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "probability")


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence families named in each document."""
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
