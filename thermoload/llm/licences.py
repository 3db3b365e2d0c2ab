"""Licence scans by sentence rules.

Texts are cut into sentences, sentences are normalised (lower case, letters,
digits and dots only) and those that carry known licence phrases are
replaced by their identifiers.  Names behind "SPDX-License-Identifier:" and
"License:" are identifiers of their own.  The sequence of identifiers is then matched
against ordered rules: full licence texts first, then notices that name a
licence, then general remarks.  Identifiers that a rule has used up are not
offered to later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.storage import read_table

# Words up to the first version that follows a name, so that a version is not taken from another licence.
_TO_VERSION = r"(?:(?! (?:version|v) ?[0-9]).)* (?:version|v) ?"

# Identifier of a licence phrase and the pattern that a normalised sentence must contain.
# A sentence has all identifiers that match, but only the first of each family below.
SENTENCES = [
    ("mitGrant", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("iscGrant", "permission to use copy modify and or distribute this software for any purpose"),
    ("noticeKept", "above copyright notice and this permission notice shall be included in all copies"),
    ("noticeAppears", "provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsdGrant", "redistribution and use in source and binary forms with or without modification"),
    ("bsdSource", "redistributions of source code must retain"),
    ("bsdBinary", "redistributions in binary form must reproduce"),
    ("bsdEndorse", "neither the names? of .* may be used to endorse or promote"),
    ("asIs", "(software|work|program) is provided .*as is"),
    ("noLiability", "in no event shall .* be liable"),
    ("noWarranty", "without any warranty without even the implied warranty"),
    ("spdx", "spdx license identifier"),
    ("agpl3", r"gnu affero general public license|\bagpl ?v?3"),
    ("lgpl3", rf"gnu (lesser|library) general public license{_TO_VERSION}3|\blgpl ?v?3"),
    ("lgpl2", rf"gnu (lesser|library) general public license{_TO_VERSION}2|\blgpl ?v?2"),
    ("lgpl", r"gnu (lesser|library) general public license|\blicen[cs]e lgpl\b"),
    ("gpl3", rf"gnu general public license{_TO_VERSION}3|\bgpl ?v?3"),
    ("gpl2", rf"gnu general public license{_TO_VERSION}2|\bgpl ?v?2"),
    ("gpl", r"gnu general public license|\blicen[cs]e gpl\b"),
    ("apache2", rf"apache license({_TO_VERSION}| )2(\.0)?\b|\blicen[cs]e apache v?2(\.0)?\b"),
    ("mpl2", rf"mozilla public license({_TO_VERSION}| )2|\bmpl ?v?2"),
    ("ccZero", r"\bcc0\b|creative commons zero"),
    ("ccByNcNd", r"\bcc by nc nd|attribution noncommercial noderiv"),
    ("ccByNcSa", r"\bcc by nc sa|attribution noncommercial sharealike"),
    ("ccByNc", r"\bcc by nc|attribution noncommercial"),
    ("ccByNd", r"\bcc by nd|attribution noderiv"),
    ("ccBySa", r"\bcc by sa|attribution sharealike"),
    ("ccBy", r"\bcc by\b|creative commons attribution"),
    ("bsd3", r"\b(3 clause|new|modified) bsd licen[cs]e|bsd 3 clause"),
    ("bsd2", r"\b(2 clause|simplified) bsd licen[cs]e|bsd 2 clause"),
    ("bsd", r"\bbsd licen[cs]e|\blicen[cs]e bsd\b"),
    ("mit", r"\bmit licen[cs]e"),
    ("publicDomain", "(in|into|to) the public domain"),
    ("allRights", "all rights reserved"),
    ("seeFile", r"see (the )?(accompanying )?(file )?licen[cs]e\b.* for (details|terms|more)"),
    ("otherLicence", r"(licen[cs]ed|released|distributed|available) under .*licen[cs]e"),
]

# Of these only the first that matches a sentence counts: the later ones are less exact.
FAMILIES = [
    ["lgpl3", "lgpl2", "lgpl"],
    ["gpl3", "gpl2", "gpl"],
    ["ccByNcNd", "ccByNcSa", "ccByNc", "ccByNd", "ccBySa", "ccBy"],
    ["bsd3", "bsd2", "bsd"],
    ["ccZero", "publicDomain"],
]
# Remarks that may stand between the sentences of a licence.
GENERAL = ["asIs", "noLiability", "noWarranty", "allRights"]
# These say only that there is a licence, and count in sentences that have no identifier but general ones.
VAGUE = ["seeFile", "otherLicence"]

# Licence and the identifiers that prove it, in this order; warranty and liability sentences may stand between them.
RULES = [
    ("MIT", ["mitGrant", "noticeKept", "asIs"]),
    ("MIT", ["mitGrant", "noticeKept"]),
    ("ISC", ["iscGrant", "noticeAppears"]),
    ("ISC", ["iscGrant"]),
    ("BSD-3-Clause", ["bsdGrant", "bsdSource", "bsdBinary", "bsdEndorse"]),
    ("BSD-2-Clause", ["bsdGrant", "bsdSource", "bsdBinary"]),
    ("AGPL-3.0", ["agpl3"]),
    ("LGPL-3.0", ["lgpl3"]),
    ("LGPL-2.1", ["lgpl2"]),
    ("LGPL", ["lgpl"]),
    ("GPL-3.0", ["gpl3"]),
    ("GPL-2.0", ["gpl2"]),
    ("GPL", ["gpl"]),
    ("Apache-2.0", ["apache2"]),
    ("MPL-2.0", ["mpl2"]),
    ("CC0-1.0", ["ccZero"]),
    ("CC-BY-NC-ND", ["ccByNcNd"]),
    ("CC-BY-NC-SA", ["ccByNcSa"]),
    ("CC-BY-NC", ["ccByNc"]),
    ("CC-BY-ND", ["ccByNd"]),
    ("CC-BY-SA", ["ccBySa"]),
    ("CC-BY", ["ccBy"]),
    ("BSD-3-Clause", ["bsd3"]),
    ("BSD-2-Clause", ["bsd2"]),
    ("BSD", ["bsd"]),
    ("MIT", ["mit"]),
    ("public-domain", ["publicDomain"]),
    ("named-by-SPDX", ["spdx"]),
    ("unknown-licence", ["otherLicence"]),
    ("unknown-licence", ["seeFile"]),
    ("all-rights-reserved", ["allRights"]),
]

# Names that "License: X" may give, besides those of the rules.
OTHER_NAMES = ["0BSD", "Artistic-2.0", "BSL-1.0", "EPL-1.0", "EPL-2.0", "PostgreSQL", "Unlicense", "WTFPL", "Zlib"]

# Sentences without any of these words cannot match a phrase above.
_CUE = r"(?i)licen[cs]e|copyright|permission|redistribution|\b[AL]?GPL|\bMPL|SPDX|\bCC[ -]?(BY|0)|attribution|reserved|public domain|endorse|as is|warrant|liable|creative commons"
# Sentences end at a stop before white space, at a blank line, or where a line that ends in a stop does.
# Colons and semicolons stand between a licence and its version, and end none.
_END = r"(?<=[.!?])\s+|\n\s*\n"

_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
_NAMES = rf"{_NAME}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{_NAME})*"
_SPDX = rf"(?i)SPDX-License-Identifier[\"']?[ \t]*:[ \t]*[\"']?({_NAMES})"
_FIELD = rf"(?i)(?<![\p{{L}}\p{{N}}-])Licen[cs]e[\"']?[ \t]*:[ \t]*[\"']?({_NAMES})"


def _declared(sentence: Column) -> Column:
    """Licences named behind "SPDX-License-Identifier:", and known ones behind "License:", each as ``is:`` and its name."""
    known = {n.lower(): n for n in [licence for licence, _ in RULES] + OTHER_NAMES}
    spelled = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def names(pattern: str) -> Column:
        found = F.array_join(F.regexp_extract_all(sentence, F.lit(pattern)), " or ")
        # An exception behind "with" is no licence.
        found = F.regexp_replace(found, r"(?i)\s+with\s+[^\s)]+|[()]", "")
        found = F.filter(F.split(found, r"(?i)\s+(?:or|and)\s+"), lambda n: ~F.lower(n).isin("", "none", "noassertion"))
        # The rules name the GNU licences without "or later", and those of Creative Commons without their version.
        return F.transform(found, lambda n: F.regexp_replace(
            F.regexp_replace(n, r"(?i)(-only|-or-later|\+)$", ""), r"(?i)^(CC-BY[A-Z-]*)-[0-9.]+$", "$1"
        ))

    spdx = F.transform(names(_SPDX), lambda n: F.coalesce(spelled[F.lower(n)], n))
    field = F.filter(F.transform(names(_FIELD), lambda n: spelled[F.lower(n)]), lambda n: n.isNotNull())
    return F.transform(F.array_distinct(F.concat(spdx, field)), lambda n: F.concat(F.lit("is:"), n))


def licence_sentences(text: Column) -> Column:
    """Identifiers of the licence sentences of a text, in order; those of one sentence in the order of the table."""
    cued = F.filter(F.split(text, _END), lambda s: s.rlike(_CUE))
    patterns = dict(SENTENCES)
    families = {f[0]: f for f in FAMILIES + [VAGUE]}
    later = {i for f in families.values() for i in f[1:]}

    def first(plain: Column, family: list[str]) -> Column:
        return F.coalesce(*[F.when(plain.rlike(patterns[i]), F.lit(i)) for i in family])

    def phrases(plain: Column) -> Column:
        exact = [first(plain, families.get(i, [i])) for i in patterns if i not in later and i != VAGUE[0]]
        return F.filter(F.array(*exact), lambda i: i.isNotNull())

    def identify(sentence: Column) -> Column:
        # What an SPDX line declares is taken as it stands; the phrases are sought in the rest.
        rest = F.regexp_replace(sentence, _SPDX, " ")
        plain = F.trim(F.regexp_replace(F.lower(rest), r"[^\p{L}\p{N}.]+|\.(?!\d)", " "))
        plain = F.regexp_replace(plain, " +", " ")
        # Each sentence is normalised once: a one-item array carries it through the patterns.
        return F.flatten(F.transform(F.array(F.struct(plain.alias("plain"), _declared(sentence).alias("declared"))), named))

    def named(s: Column) -> Column:
        general = F.array(*map(F.lit, GENERAL))
        vague = lambda f: F.filter(F.array(first(s["plain"], VAGUE)), lambda i: i.isNotNull() & (F.size(F.array_except(f, general)) == 0))
        return F.transform(F.array(F.concat(s["declared"], phrases(s["plain"]))), lambda f: F.concat(f, vague(f)))[0]

    return F.flatten(F.transform(cued, identify))


def match_rules(sentences: Column) -> Column:
    """Licences that a sequence of sentence identifiers proves, in the order of the rules' matches in the text."""
    line = F.concat(F.lit(";"), F.array_join(sentences, ";;"), F.lit(";"))
    line = F.regexp_replace(line, ";is:([^;]+);", "<$1>")
    general = f"(?:;(?:{'|'.join(GENERAL)});)*"
    for licence, needed in RULES:
        line = F.regexp_replace(line, general.join(f";{i};" for i in needed), f"<{licence}>")
    return F.array_distinct(F.regexp_extract_all(line, F.lit("<([^>]+)>")))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Add ``licence_sentences`` and ``licences`` to every row of ``docs`` (column ``text``), dropping the text.

    Both are empty arrays for null and empty texts and texts without licence
    sentences.  Rows stay apart even if they repeat; existing columns of the
    new names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "licence_sentences", "licences")]
    none = F.array().cast("array<string>")
    cued = F.when(F.col("text").rlike(_CUE), licence_sentences(F.col("text")))
    found = docs.select(*kept, F.coalesce(cued, none).alias("licence_sentences"))
    matched = F.when(F.size("licence_sentences") > 0, match_rules(F.col("licence_sentences")))
    return found.withColumn("licences", F.coalesce(matched, none))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
