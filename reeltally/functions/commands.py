"""Column expressions that validate and parse text commands such as ``comp 7 41``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    substr,
    substring_index,
    when,
)

OK = "ok"
EXTRA_COMMA = "extra_comma"
INVALID = "invalid"

_ID_PATTERN = "[0-9]{1,18}+"
_YEAR_PATTERN = "[0-9]{4}"
_TITLE_PATTERN = '"[^"]++"'
_GENRE_PATTERN = "[^, ]++(?: ++[^, ]++)*+"


def _build_list_pattern(term_pattern: str) -> str:
    return f" ++(?:{term_pattern})(?: *+, *+(?:{term_pattern}))*+"


# Regex for the arguments accepted by each command verb.
ARGUMENT_PATTERNS = {
    "all": "",
    "cluster": "",
    "comp": f" ++{_ID_PATTERN} ++{_ID_PATTERN}",
    "fav": _build_list_pattern(_ID_PATTERN),
    "genre": _build_list_pattern(_GENRE_PATTERN),
    "movie": _build_list_pattern(f"{_ID_PATTERN}|{_TITLE_PATTERN}"),
    "rec": f" ++{_ID_PATTERN}",
    "watch": _build_list_pattern(_ID_PATTERN),
    "year": _build_list_pattern(_YEAR_PATTERN),
}


def is_valid_command(text: Column, *verbs: str) -> Column:
    """Return whether the entire text matches one of ``verbs`` and its argument pattern."""
    command_pattern = "|".join(verb + ARGUMENT_PATTERNS[verb] for verb in verbs)
    return text.rlike(rf"\A(?:{command_pattern}) *+\z")


def extract_command_verb(text: Column) -> Column:
    """Extract the verb from a valid command."""
    return substring_index(text, " ", 1)


def extract_command_terms(text: Column) -> Column:
    """Extract the trimmed arguments from a valid command, in order. Titles keep their quotes."""
    verb = extract_command_verb(text)
    arguments = substr(text, length(verb) + 1)
    genres = regexp_extract_all(arguments, lit(_GENRE_PATTERN), 0)
    ids_and_titles = regexp_extract_all(
        arguments, lit(f"{_TITLE_PATTERN}|{_ID_PATTERN}"), 0
    )
    return when(verb == "genre", genres).otherwise(ids_and_titles)


def command_status(text: Column) -> Column:
    """Return ``extra_comma`` for a trailing comma, ``ok`` for a valid command, else ``invalid``."""
    user_a, user_b = (
        get(extract_command_terms(text), i).try_cast("long") for i in (0, 1)
    )
    return (
        when(rtrim(text).endswith(","), EXTRA_COMMA)
        .when(is_valid_command(text, "comp") & (user_a == user_b), INVALID)
        .when(is_valid_command(text, *ARGUMENT_PATTERNS), OK)
        .otherwise(INVALID)
    )
