"""Detect licences in documents by sentence matching (based on German, Manabe and Inoue, 2010).

Sentences containing a legal keyword are normalised and mapped to the ids of known licence sentences. Ordered rules
then consume consecutive ids. An unknown legal sentence breaks the sequence, so a licence with an added or modified
clause is not misclassified as the original. Uses only built-in Spark expressions and requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tickloom.llm.columns import with_columns_evaluated_once, let, text_or_empty

UNKNOWN = "unknown"
# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)
# Every KNOWN_SENTENCES match contains one of these stems. Each is a single word because lines may wrap between words.
LEGAL_STEMS = "licen copyright rights permission warrant redistribut liable under software gnu".split()


class LicenseRule(NamedTuple):
    """Maps consecutive sentence ids to a licence. A ``fallback`` rule applies only when no regular rule matches."""

    license: str
    category: str
    sentences: tuple[str, ...]
    fallback: bool = False


_GRANT_PATTERN = (
    r"(?<!\bnot )(?<!\bnot be )(?<!\bnever )(?<!\bno longer )"
    r"\b(?:licensed|released|distributed|published|available|provided|modify it) under (?:the terms of )?(?:the |an? )?"
)
_VERSION_PATTERN = "(?:version |v ?)?"
_FSF_PATTERN = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER_PATTERN = (
    "(?: 0)?(?: of the license| license)? or (?:at your option )?(?:any )?later"
)
# Name patterns and versions for GNU licences, followed by spelling variants of Creative Commons conditions.
_GNU_LICENSES = {
    "GPL": ("general public license|gpl", (2, 3)),
    "LGPL": ("(?:lesser|library) general public license|lgpl", (2.1, 3)),
    "AGPL": ("affero general public license|agpl", (3,)),
}
_CC_CONDITION_PATTERNS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv[a-z]*",
    "SA": "sa|share ?alike",
}


def _build_named_licenses() -> dict[str, tuple[str, str]]:
    """Map each licence that a single sentence can grant by name to its category and normalised name pattern."""
    licenses = {
        "MIT": ("permissive", "mit"),
        "ISC": ("permissive", "isc"),
        "Apache-2.0": (
            "permissive",
            f"apache (?:software )?(?:license )?{_VERSION_PATTERN}2",
        ),
        "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
        "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        "MPL-2.0": ("copyleft", f"(?:mozilla public license|mpl) ?{_VERSION_PATTERN}2"),
        "CC0-1.0": ("public_domain", "cc0|creative commons (?:zero|cc0)"),
        "Unlicense": ("public_domain", "unlicense"),
    }
    for family, (name_pattern, versions) in _GNU_LICENSES.items():
        title_pattern = f"(?:gnu )?(?:{name_pattern})"
        licenses[family] = (
            "copyleft",
            f"{title_pattern}(?! ?{_FSF_PATTERN}{_VERSION_PATTERN}[0-9])",
        )
        for version in versions:
            versioned_pattern = f"{title_pattern} ?{_FSF_PATTERN}{_VERSION_PATTERN}{str(version).replace('.', ' ')}"
            licenses[f"{family}-{version:.1f}-only"] = (
                "copyleft",
                f"{versioned_pattern}(?!{_OR_LATER_PATTERN})",
            )
            licenses[f"{family}-{version:.1f}-or-later"] = (
                "copyleft",
                versioned_pattern + _OR_LATER_PATTERN,
            )
    cc_categories = {(): "permissive", ("SA",): "copyleft", ("ND",): "no_derivatives"}
    cc_categories |= {
        ("NC", *base_conditions): "non_commercial" for base_conditions in cc_categories
    }
    for conditions, category in cc_categories.items():
        suffix_pattern = "".join(
            f" (?:{_CC_CONDITION_PATTERNS[condition]})" for condition in conditions
        )
        name_pattern = rf"(?:cc|creative commons) (?:by|attribution){suffix_pattern}\b(?! (?:{'|'.join(_CC_CONDITION_PATTERNS.values())})\b)"
        licenses["-".join(("CC-BY", *conditions))] = (category, name_pattern)
    return licenses


_NAMED_LICENSES = _build_named_licenses()

# Regexes applied to normalised sentences: distinctive phrases from standard licence texts, and grants by licence name.
KNOWN_SENTENCES = {
    "copyright": r"\bcopyright (?:c )?[0-9]{4}",
    "rights_reserved": r"\ball rights reserved\b",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "as_is": r"\b(?:the|this) software is provided (?:by [a-z0-9 ]{1,120} )?as is\b",
    "no_liability": r"\bin no event shall [a-z0-9 ]{1,120} be liable for\b",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "software distributed under the license is distributed on an as is basis",
    "apache_terms": "see the license for the specific language governing permissions and limitations",
    "gnu_no_warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu_details": "see the gnu (?:lesser |library |affero )?general public license for more details",
    "gnu_copy": "you should have received a copy of the gnu",
    "mpl_terms": f"this source code form is subject to the terms of the mozilla public license {_VERSION_PATTERN}2",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    **{
        f"grants_{license_id}": rf"(?:{_GRANT_PATTERN}|\bspdx license identifier )(?:{pattern})\b"
        for license_id, (_, pattern) in _NAMED_LICENSES.items()
    },
}

_BSD_TERMS = ("bsd_permission", "bsd_source", "bsd_binary")
# Rules consume sentences in order, so a rule must precede any rule that matches a subset of its sentences.
LICENSE_RULES = (
    LicenseRule(
        "BSD-3-Clause", "permissive", (*_BSD_TERMS, "bsd_endorsement", "as_is")
    ),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD_TERMS, "as_is")),
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_notice", "as_is")),
    LicenseRule("MIT-0", "permissive", ("mit_permission", "as_is")),
    LicenseRule("ISC", "permissive", ("isc_permission", "as_is")),
    LicenseRule("MPL-2.0", "copyleft", ("mpl_terms",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense_release",)),
    *(
        LicenseRule(license_id, category, (f"grants_{license_id}",))
        for license_id, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule(
        "All-Rights-Reserved", "proprietary", ("rights_reserved",), fallback=True
    ),
)

# Split on terminal punctuation (except after an abbreviation), or on a line that is blank apart from comment markers.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b(?:v|ver|inc|ltd|co)\.)\s|\n[ \t\r#*/;]*\n"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = KNOWN_SENTENCES,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, the most restrictive ``category`` and ``sentence_ids`` for each row of ``docs``.

    Both arrays are in text order, and ``licenses`` is deduplicated. If no licence is detected, the category is
    ``unknown`` when a sentence mentions licences or rights, and ``none`` otherwise, including for null and empty text.
    Rows are scanned independently, so null and duplicate ids pass through. Patterns outside ``KNOWN_SENTENCES`` need
    not contain a legal keyword: using them disables the keyword prefilter and checks every sentence, which is slower.
    """
    prefilter = (
        _contains_legal_terms
        if set(patterns.values()) <= set(KNOWN_SENTENCES.values())
        else isnotnull
    )
    lowercased_docs = with_columns_evaluated_once(
        docs.select("doc_id", "text"), lowered=lower(text_or_empty())
    )
    candidates = when(
        prefilter(col("lowered")),
        F.filter(split("lowered", _SENTENCE_END_PATTERN), prefilter),
    )
    matched_ids = transform(
        candidates,
        lambda sentence: let(
            _normalise_sentence(sentence),
            lambda normalised: _match_sentence_ids(normalised, patterns),
        ),
    )
    df = with_columns_evaluated_once(
        lowercased_docs, sentence_ids=coalesce(flatten(matched_ids), array())
    )
    df = with_columns_evaluated_once(
        df, matched=_match_rules(col("sentence_ids"), rules)
    )
    primary_matches = F.filter("matched", lambda rule: ~rule["fallback"])
    df = with_columns_evaluated_once(
        df,
        found=when(size(primary_matches) > 0, primary_matches).otherwise(
            col("matched")
        ),
    )
    strictest_category = get(lit(list(CATEGORIES)), array_max("found.strictness"))
    category = coalesce(
        strictest_category, when(size("sentence_ids") > 0, UNKNOWN), lit("none")
    )
    licenses = array_distinct("found.license")
    return df.select(
        "doc_id", licenses.alias("licenses"), category.alias("category"), "sentence_ids"
    )


def _contains_legal_terms(text: Column) -> Column:
    return reduce(lambda acc, stem: acc | text.contains(stem), LEGAL_STEMS, lit(False))


def _normalise_sentence(sentence: Column) -> Column:
    return replace(
        trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")),
        lit("licenc"),
        lit("licens"),
    )


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the pattern ids matching a normalised sentence. Lines without a full stop merge, so several may match."""
    positions = [
        struct(
            regexp_instr(sentence, lit(pattern)).alias("at"),
            lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in patterns.items()
    ]
    matched_ids = sort_array(
        F.filter(array(*positions), lambda position: position["at"] > 0)
    )["name"]
    has_legal_terms = sentence.rlike(
        r"\b(?:licens|copyright|rights\b|permission|warrant|redistribut|liable\b)"
    )
    return let(
        matched_ids,
        lambda ids: when((size(ids) == 0) & has_legal_terms, lit([UNKNOWN])).otherwise(
            ids
        ),
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules in text order, by replacing each rule's sequence of sentence ids with its index."""
    encoded_ids = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    encoded_rules = lit([f"<{'><'.join(rule.sentences)}>" for rule in rules])
    replaced = aggregate(
        sequence(lit(0), lit(len(rules) - 1)),
        encoded_ids,
        lambda acc, i: replace(
            acc, encoded_rules[i], concat(lit("#"), i.cast("string"))
        ),
    )
    rule_structs = [
        struct(
            lit(rule.license).alias("license"),
            lit(CATEGORIES.index(rule.category)).alias("strictness"),
            lit(rule.fallback).alias("fallback"),
        )
        for rule in rules
    ]
    rule_indices = regexp_extract_all(
        when(size(sentence_ids) > 0, replaced).otherwise(""), lit("#([0-9]+)")
    )
    return transform(rule_indices, lambda i: array(*rule_structs)[i.cast("int")])
