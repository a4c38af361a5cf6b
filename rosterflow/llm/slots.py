"""Parse text into a template of fixed words and slots for numbers, names, units and pronouns.

Each token is encoded as one integer: the hash of its lowercase text, with its kind in the low bits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rosterflow.llm.columns import bind_once, null_to_empty

FIXED, NUMBER, NAME, UNIT, PRONOUN, PAUSE = range(6)
_KIND_BITS = 3

# Characters that terminate a multi-token name, number or unit.
DELIMITERS = '\n.,:;!?()"|*>'
NUMBER_PATTERN = r"[0-9]+(?:[.,][0-9]+){0,8}"

# Matches a word, a number or ordinal, a run of delimiters, a currency or percent sign, or a single
# kana or Chinese character.
TOKEN_PATTERN = (
    r"[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]+"
    rf"|{NUMBER_PATTERN}(?i:(?:st|nd|rd|th)\b)?"
    rf"|[{DELIMITERS}]+"
    r"|[\p{Sc}%\x{3040}-\x{9FFF}]"
)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()

# Units of length, mass, volume, time, speed, money and proportion, plus compound-unit modifiers.
UNIT_SYMBOLS = (
    "mm cm m km ft feet inches mg g kg lb lbs oz ml min h mph $ € £ ¥ % percent".split()
)
UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    gram kilogram ounce pound ton liter litre gallon second minute hour day week month year
    cent dollar euro degree
""".split()
UNIT_MODIFIERS = "per square cubic".split()
UNITS = [
    *UNIT_SYMBOLS,
    *UNIT_NOUNS,
    *(f"{noun}s" for noun in UNIT_NOUNS),
    *UNIT_MODIFIERS,
]

# Pronouns are slots because they can change when a person's name is substituted.
PRONOUNS = (
    "he him his himself she her hers herself they them their theirs themselves".split()
)

# Words that are capitalized at the start of a sentence but are not names.
SENTENCE_STARTERS = """
    after an and at before but by calculate each every find for from how if in is it of on that the
    then there these this to what when where which who why with
""".split()


def tokens(text: Column | str) -> Column:
    """Tokenize text, treating capitalized words as names and reordering ``$5`` to ``5 $``."""

    def classify_token(raw: Column, lowered: Column) -> Column:
        lexicon_token = (
            when(lowered.isin(NUMBER_WORDS), _encode_token(lowered, NUMBER))
            .when(lowered.isin(PRONOUNS), _encode_token(lowered, PRONOUN))
            .otherwise(_encode_token(rtrim(lowered, lit("s")), UNIT))
        )
        is_name = (
            (raw != lowered) & ~lowered.isin(SENTENCE_STARTERS) & raw.rlike(r"^.\p{Ll}")
        )
        return (
            when(
                F.ascii(raw).between(ord("0"), ord("9")), _encode_token(lowered, NUMBER)
            )
            .when(F.ascii(raw).isin(*map(ord, DELIMITERS)), PAUSE)
            .when(lowered.isin(*NUMBER_WORDS, *PRONOUNS, *UNITS), lexicon_token)
            .when(is_name, _encode_token(lowered, NAME))
            .otherwise(_encode_token(lowered, FIXED))
        )

    normalized_text = regexp_replace(
        null_to_empty(text), rf"([$€£¥]) ?({NUMBER_PATTERN})", " $2$1"
    )
    return bind_once(
        regexp_extract_all(normalized_text, lit(TOKEN_PATTERN), 0),
        lambda matches: zip_with(
            matches, transform(matches, lambda x: lower(x)), classify_token
        ),
    )


def wording(text_tokens: Column) -> Column:
    """Drop delimiter tokens so that comparisons ignore punctuation and spacing."""
    return F.filter(text_tokens, lambda token: kind(token) != PAUSE)


def template(text_tokens: Column) -> Column:
    """Collapse each slot (e.g. ``New York``, ``twenty-five`` or ``km/h``) into a single token."""

    def is_run_start(idx: Column) -> Column:
        token_kind = kind(text_tokens[idx])
        return (
            (token_kind == FIXED)
            | (idx == 0)
            | (token_kind != kind(get(text_tokens, idx - 1)))
        )

    def merge_run(start: Column, stop: Column) -> Column:
        first = text_tokens[start]
        run_tokens = transform(sequence(start, stop - 1), lambda idx: text_tokens[idx])
        return when(stop == start + 1, first).otherwise(
            _encode_token(run_tokens, kind(first))
        )

    def merge_runs(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: merge_run(start, coalesce(get(starts, i + 1), size)),
        )

    size = F.size(text_tokens)
    indices = transform(text_tokens, lambda _, idx: idx)
    return wording(bind_once(F.filter(indices, is_run_start), merge_runs))


def kind(token: Column) -> Column:
    return token.bitwiseAND((1 << _KIND_BITS) - 1)


def normalized_form(token: Column) -> Column:
    """Return the token's hash without its kind. The hash ignores case and unit plurals."""
    return shiftright(token, _KIND_BITS)


def canonicalize_token(token: Column, keep_values: Column) -> Column:
    """Return the normalized form, masking slots with their kind unless ``keep_values`` is true."""
    return when(keep_values | (kind(token) == FIXED), normalized_form(token)).otherwise(
        kind(token)
    )


def _encode_token(value: Column, token_kind: Column | int) -> Column:
    return shiftleft(xxhash64(value), _KIND_BITS).bitwiseOR(token_kind)
