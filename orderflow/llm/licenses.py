"""License scans of file trees, in DataFrame operations only.

An SPDX tag names a file's license. Other notices, wrapped over several lines
or not, are compared with license templates by the cosine of their TF-IDF
vectors. A license file speaks for its directory, and a file without a notice
of its own takes the license of its nearest directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whole texts of the BSD licenses, which differ by one clause.
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: SPDX identifiers with the words by which files declare them or license files begin.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                         "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                         "option) any later version."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                         "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                         "option) any later version."),
    ("LGPL-2.1-only", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                          "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                          "(at your option) any later version."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_ENDORSEMENT} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_ENDORSEMENT}"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

NOTICE = r"(?i)licen[sc]e|public domain|SPDX-|permission (?:is|to use)|redistribution and use"
#: A notice that says which license doesn't apply.
DENIAL = r"(?i)\b(?:not|never)\s+(?:\w+\s+){0,2}(?:released|licen[sc]ed|covered|distributed|available|published)\s+(?:\w+\s+){0,2}under\b"
LICENSE_FILE = r"(?i)^(?:un)?licen[sc]e|^copying|^notice"
LEAST_COSINE = 0.6
#: Neighbouring comment lines with text, and the lines without text between paragraphs.
COMMENT_LINES = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%|<!--)[^\nA-Za-z0-9]*+[A-Za-z0-9][^\n]*+\n?+)++"
#: Neighbouring comment lines, those without text included.
WHOLE_COMMENT = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%|<!--)[^\n]*+\n?+)++"
BETWEEN_PARAGRAPHS = r"\n[^\nA-Za-z0-9]*+(?=\n)"
#: A tag with its expression, such as ``(MIT OR Apache-2.0)``.
SPDX_ID = r"\(*[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"
END_OF_TERMS = "END OF TERMS AND CONDITIONS"  # after it, license files show notices for others to use


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _version(license: Column) -> Column:
    """Version in an SPDX identifier, such as ``2.1``, or empty; a final ``.0`` doesn't count."""
    return F.regexp_replace(F.regexp_extract(license, "[A-Z0]-?([0-9]+[.][0-9]+)", 1), "[.]0$", "")


def _versions_in(notice: Column) -> Column:
    return F.transform(F.regexp_extract_all(notice, F.lit("[0-9]+(?:[.][0-9]+)*"), F.lit(0)), lambda n: F.regexp_replace(n, "[.]0$", ""))


def template_postings(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """``(term, idf, postings)`` of all templates: per term, the template numbers and normalised weights."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, text string")
    counts = rows.select("template", "license", F.explode(_terms(F.col("text"))).alias("term")).groupBy("template", "license", "term").count()
    idf = counts.groupBy("term").agg((F.log(F.lit(len(templates) + 1.0) / F.count(F.lit(1))) + 1).alias("idf"))
    weighted = counts.join(idf, "term").withColumn("weight", F.col("count") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return (weighted.join(norms, "template").groupBy("term", "idf")
            .agg(F.collect_list(F.struct("template", "license", (F.col("weight") / F.col("norm")).alias("weight"))).alias("postings")))


def notice_matches(notices: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """``notices`` (columns ``repo``, ``path``, ``notice``) reduced to each file's best ``license`` and ``cosine``.

    Of the notices that are close enough to a template, the one that shares the
    most with it counts, since licenses may begin alike and differ in a clause.

    A term that no template has counts as rarer than any that one has. Only
    terms that occur in templates meet the postings, which are as small as the
    template list and so are broadcast. A license with a version only matches
    notices that name this version.

    Notices are shuffled as texts, which are shorter than their terms and
    products; all that follows then happens where a file's notices lie.
    """
    terms = (notices.repartition("repo", "path").withColumn("notice_id", F.monotonically_increasing_id()).withColumn("versions", F.array_distinct(_versions_in(F.col("notice"))))
             .select("repo", "path", "notice_id", "versions", F.explode(_terms(F.col("notice"))).alias("term"))
             .groupBy("repo", "path", "notice_id", "versions", "term").count())
    postings = F.broadcast(template_postings(notices.sparkSession, templates))
    weight = F.col("count") * F.coalesce("idf", F.log(F.lit(len(templates) + 1.0)) + 1)
    itself = F.array(F.struct(F.lit(-1).alias("template"), F.lit(None).cast("string").alias("license"), weight.alias("weight")))
    products = (terms.join(postings, "term", "left").withColumn("weight", weight)
                .withColumn("posting", F.explode(F.concat(itself, F.coalesce("postings", F.array()))))
                .groupBy("repo", "path", "notice_id", "versions", "posting.template", "posting.license")
                .agg(F.sum(F.col("weight") * F.col("posting.weight")).alias("product")))
    version = _version(F.col("license"))
    same_version = (F.col("template") >= 0) & ((version == "") | F.array_contains("versions", version))
    # Rounded, so that the order of summation doesn't decide between equal matches.
    best = products.groupBy("repo", "path", "notice_id").agg(
        F.sqrt(F.max(F.when(F.col("template") < 0, F.col("product")))).alias("norm"),
        F.max(F.when(same_version, F.struct(F.round("product", 9).alias("product"), "license"))).alias("best"))
    cosine = F.round(F.col("best.product") / F.col("norm"), 9)
    scored = best.select("repo", "path", F.struct("best.product", cosine.alias("cosine"), "best.license").alias("best"))
    return (scored.where(F.col("best.cosine") >= LEAST_COSINE).groupBy("repo", "path").agg(F.max("best").alias("best"))
            .select("repo", "path", "best.license", "best.cosine"))


def _notices(text: Column) -> Column:
    """Lines, paragraphs of comments, whole comments and paragraphs that may be license notices."""
    comments = [F.regexp_extract_all(text, F.lit(lines), F.lit(0)) for lines in (COMMENT_LINES, WHOLE_COMMENT)]
    parts = F.concat(F.split(text, "\n"), *comments, F.split(text, BETWEEN_PARAGRAPHS))
    return F.array_distinct(F.filter(parts, lambda part: part.rlike(NOTICE) & ~part.rlike(DENIAL)))


def _ancestors(directory: Column) -> Column:
    """A directory and all above it up to the root, each with its depth."""
    parts = F.filter(F.split(directory, "/"), lambda p: p != "")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("directory")))


def scan(files: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``license``, ``found_in`` and ``cosine`` to ``files`` (``repo``, ``path``, ``text`` and any others); ``text`` goes.

    ``found_in`` is ``file`` for a notice in the file itself, the license
    directory for an inherited license (empty for the root), and null without
    one. An SPDX tag counts before other notices, and of those the fullest match. Null repositories and
    paths count as empty, null texts have no notice, texts are read whole,
    repeated rows get the same answer, and only carried columns named like a
    result are replaced.
    """
    templates = templates or TEMPLATES
    clean = [F.coalesce(c, F.lit("")).alias(c) for c in ("repo", "path")]
    name, directory = F.regexp_extract("path", "[^/]*$", 0), F.regexp_replace("path", "/*[^/]*$", "")
    noticed = files.where(F.col("text").rlike(NOTICE)).select(*clean, "text", F.regexp_extract("text", SPDX_TAG, 1).alias("tag"))
    terms, found = F.substring_index("text", END_OF_TERMS, 1), _notices(F.col("text"))
    notices = noticed.where(F.col("tag") == "").select("repo", "path", F.explode(
        F.when(name.rlike(LICENSE_FILE), F.array_append(_notices(terms), terms)).otherwise(found)).alias("notice"))
    tagged = noticed.where(F.col("tag") != "").select("repo", "path", F.col("tag").alias("license"), F.lit(1.0).alias("cosine"), F.lit(True).alias("by_tag"))
    own = (notice_matches(notices, templates).withColumn("by_tag", F.lit(False)).unionByName(tagged).groupBy("repo", "path")
           .agg(F.max(F.struct("by_tag", "cosine", "license")).alias("best")).select("repo", "path", "best.license", "best.cosine"))
    # A filter on the files' names would make Spark look for their notices a second time.
    directories = (own.groupBy("repo", directory.alias("directory"))
                   .agg(F.max(F.when(name.rlike(LICENSE_FILE), F.struct("cosine", "license"))).alias("declared")).where(F.col("declared").isNotNull()))
    above = (files.select(*clean).select("repo", directory.alias("of")).distinct()
             .select("repo", "of", F.explode(_ancestors(F.col("of"))).alias("above")).select("repo", "of", "above.*"))
    nearest = (above.join(directories, ["repo", "directory"]).groupBy("repo", "of")
               .agg(F.max(F.struct("depth", "directory", "declared")).alias("nearest")))
    others = [c for c in files.columns if c not in ("repo", "path", "text", "license", "found_in", "cosine")]
    carried = [F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(others)]
    return (files.select(*clean, *carried).withColumn("of", directory)
            .join(own, ["repo", "path"], "left").join(nearest, ["repo", "of"], "left")
            .select("repo", "path", *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(others)], F.coalesce("license", "nearest.declared.license").alias("license"),
                    F.when(F.col("license").isNotNull(), "file").otherwise(F.col("nearest.directory")).alias("found_in"),
                    F.coalesce("cosine", "nearest.declared.cosine").alias("cosine")))
