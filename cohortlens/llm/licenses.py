"""Recognise licences from the sequence of a text's legal sentences (German, Manabe and Inoue, 2010)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import any_of
from cohortlens.llm import license_rules as rules
from cohortlens.llm.frames import unique_column_name

# Closing punctuation, unless it abbreviates; or a line that holds at most comment marks.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b(?:v|ver|inc|ltd|co|no)\.)\s|\n[ \t\r#*/;>-]*+\n"
_LINE_WRAP_PATTERN = r"\n[ \t#*/;>]*"


def _has_legal_terms(lower_text: Column) -> Column:
    return any_of(lower_text.contains(term) for term in rules.LEGAL_TERMS)


def _normalise_sentence(sentence: Column) -> Column:
    for variant, usual in {
        "licenc": "licens",
        "©": " copyright ",
        "+": " or later ",
    }.items():
        sentence = F.replace(sentence, F.lit(variant), F.lit(usual))
    return F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))


def _match_patterns(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """The identifiers of the patterns that occur in a sentence, in the order in which they do."""
    phrases = F.regexp_extract_all(
        sentence, F.lit(rf"\b(?:{'|'.join(patterns.values())})\b"), 0
    )
    cases = " ".join(
        f"WHEN phrase RLIKE r'^(?:{pattern})$' THEN '{name}'"
        for name, pattern in patterns.items()
    )
    return F.call_function("transform", phrases, F.expr(f"phrase -> CASE {cases} END"))


def _classify_sentence(sentence: Column) -> Column:
    """What a sentence is known as. It can be several things, where full stops are missing or licences are listed."""
    granted = F.regexp_extract(
        F.regexp_replace(sentence, f"{rules.NEGATED_GRANT_PATTERN}.*", ""),
        rf"\b(?:{rules.GRANT_PATTERN}) (.*)",
        1,
    )
    notices = {
        rules.notice_sentence_id(name.license): name.pattern
        for name in rules.LICENSE_NAMES
    }
    known = F.concat(
        _match_patterns(sentence, rules.SENTENCE_PATTERNS),
        _match_patterns(granted, notices),
    )
    return F.regexp_replace(F.array_join(known, " "), "^$", rules.UNKNOWN_SENTENCE)


def _is_known_sentence(lower_sentence: Column) -> Column:
    has_cue = any_of(lower_sentence.contains(word) for word in rules.CUE_WORDS)
    return has_cue & (
        _classify_sentence(_normalise_sentence(lower_sentence))
        != rules.UNKNOWN_SENTENCE
    )


def _rule_to_struct_sql(rule: rules.LicenseRule) -> str:
    sequence = "".join(f"<{name}>" for name in rule.sentences)
    rank = rules.CATEGORIES.index(rule.category)
    return f"struct('{rule.license}' AS license, {rank} AS rank, '{sequence}' AS needs)"


def _matching_rules(sentence_ids: str) -> Column:
    last_resort = _rule_to_struct_sql(rules.FALLBACK_RULE)
    return F.expr(f"""aggregate(
            array({", ".join(map(_rule_to_struct_sql, rules.RULES))}),
            struct('<' || array_join({sentence_ids}, '><') || '>' AS rest, slice(array({last_resort}), 1, 0) AS found),
            (state, rule) -> IF(contains(state.rest, rule.needs),
                struct(replace(state.rest, rule.needs, '<>') AS rest, array_append(state.found, rule) AS found), state),
            state -> IF(size(state.found) = 0 AND contains(state.rest, {last_resort}.needs),
                array({last_resort}), state.found))""")


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row with its ``license_sentences``, its sorted ``licenses`` and their strictest ``license_category``.

    The whole text is split into sentences, across line wraps and comment marks. Those with a legal term
    are normalised and mapped to identifiers, ``Unknown`` if they are none of the known ones. A known sentence
    or notice counts without such a term too. The ordered rules then look for their sequences of identifiers,
    so a mere mention or a denial of a licence is no match, and clauses count only in their proper order. This
    is one pass with built-in functions.

    A text without a recognised licence, also a null or empty one, has no licences and a null category.
    A licence stated twice is listed once. Rows are judged one by one, at any length, so repeated rows and
    null ids need no care.
    """
    lower = unique_column_name(docs, "lower_text")
    matched = unique_column_name(docs, "matched_rules")
    sentences = F.transform(
        F.split(lower, _SENTENCE_END_PATTERN),
        lambda raw: F.regexp_replace(raw, rf"\r?{_LINE_WRAP_PATTERN}", " "),
    )
    normalised = F.transform(
        F.filter(
            sentences, lambda each: _has_legal_terms(each) | _is_known_sentence(each)
        ),
        _normalise_sentence,
    )
    identifiers = F.flatten(
        F.transform(
            normalised, lambda sentence: F.split(_classify_sentence(sentence), " ")
        )
    )
    telling_words = {
        max(term.split(), key=len) for term in rules.LEGAL_TERMS + rules.CUE_WORDS
    }
    may_be_legal = any_of(F.col(lower).contains(word) for word in sorted(telling_words))
    return (
        docs.withColumn(lower, F.lower(text_col))
        .withColumn(
            "license_sentences", F.when(may_be_legal, identifiers).otherwise(F.array())
        )
        .withColumn(
            matched,
            F.when(
                F.size("license_sentences") > 0, _matching_rules("license_sentences")
            ),
        )
        .withColumn(
            "licenses",
            F.coalesce(F.sort_array(F.array_distinct(f"{matched}.license")), F.array()),
        )
        .withColumn(
            "license_category",
            F.get(F.lit(list(rules.CATEGORIES)), F.array_max(f"{matched}.rank")),
        )
        .drop(lower, matched)
    )
