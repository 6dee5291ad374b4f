"""String expressions for window keys, fingerprints, SQL templates and error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windlass.functions.conversion import full_match

# Templates allow literal text, escaped braces and the two placeholders. Other braces are invalid.
_TEMPLATE_TOKEN = r"[^{}]++|\{\{|\}\}|\{start\}|\{end\}"
TEMPLATE_PATTERN = f"(?:{_TEMPLATE_TOKEN})*+"

# Fingerprint payload for a database extraction. Existing ledgers depend on this exact format.
_EXTRACTION_SETTINGS = "url=%s;user=%s;driver=%s;fetch_size=%s;template=%s"
_FINGERPRINT_PAYLOAD = "%s;start=%s;end=%s"

# Ledger error messages for failed windows. The first placeholder is always the window key.
COUNT_MISMATCH = "Rowcount mismatch window=%s src %s dst %s"
ROWS_OUTSIDE_WINDOW = (
    "Rows outside window=%s: %s extracted rows have no time or one outside it"
)
UNCONVERTIBLE_VALUES = (
    "Unfit values in window=%s: %s rows do not convert to the destination's types"
)
WINDOW_NOT_EMPTY = (
    "Append refused for window=%s: the destination already holds %s rows in it"
)
UNPARSEABLE_TIMES = "Unreadable times in %s: %s rows cannot be placed in any window"

_WIDTH_WITH_MICROS = len("2000-01-01T00:00:00.000000")


def format_bound(bound: Column | str, zone: str = "+00:00") -> Column:
    """Format a bound as ISO 8601, including six-digit microseconds only when nonzero."""
    bound = F.col(bound) if isinstance(bound, str) else bound
    text = F.replace(bound.cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(
        text.contains("."), F.rpad(text, _WIDTH_WITH_MICROS, "0")
    ).otherwise(text)
    return F.concat(padded, F.lit(zone))


def window_key() -> Column:
    """Build a stable string key from the row's ``range_start`` and ``range_end``."""
    return F.concat(format_bound("range_start"), F.lit("__"), format_bound("range_end"))


def format_window_error(message: str, *counts: Column | str) -> Column:
    """Format one of this module's error messages with the row's window key and the given counts."""
    return F.format_string(message, window_key(), *counts)


def is_rejected_before_write(error: Column) -> Column:
    """Check whether the error indicates that the window was rejected before any data was written."""
    prefixes = [
        text.partition("%")[0]
        for text in (ROWS_OUTSIDE_WINDOW, UNCONVERTIBLE_VALUES, WINDOW_NOT_EMPTY)
    ]
    return F.coalesce(error.rlike(f"^(?:{'|'.join(prefixes)})"), F.lit(False))


def extraction_settings(
    url: Column, user: Column, driver: Column, fetch_size: Column, template: Column
) -> Column:
    """Serialize the settings that define a database extraction; return null without a template.

    The password is excluded so that rotating it does not change the fingerprint.
    """
    serialized = F.format_string(
        _EXTRACTION_SETTINGS,
        F.coalesce(url, F.lit("None")),
        F.coalesce(user, F.lit("None")),
        F.coalesce(driver, F.lit("")),
        F.coalesce(fetch_size.cast("string"), F.lit("")),
        template,
    )
    return F.when(template.isNotNull(), serialized)


def window_fingerprint(settings: Column) -> Column:
    """Return the SHA-256 of the source settings and window bounds, or null without settings."""
    payload = F.format_string(
        _FINGERPRINT_PAYLOAD,
        settings,
        format_bound("range_start"),
        format_bound("range_end"),
    )
    return F.when(settings.isNotNull(), F.sha2(payload, 256))


def is_valid_template(template: Column) -> Column:
    """Check whether every brace is part of ``{{``, ``}}``, ``{start}`` or ``{end}``."""
    return full_match(template, TEMPLATE_PATTERN)


def template_format(template: Column) -> Column:
    """Convert a template to a printf-style format string for :func:`fill_template`.

    Tokens are parsed left to right. Return null if the template is invalid.
    """

    def translate_token(token: Column) -> Column:
        return (
            F.when(token == "{start}", "%1$s")
            .when(token == "{end}", "%2$s")
            .when(token == "{{", "{")
            .when(token == "}}", "}")
            .otherwise(F.replace(token, F.lit("%"), F.lit("%%")))
        )

    tokens = F.regexp_extract_all(template, F.lit(_TEMPLATE_TOKEN), 0)
    return F.when(
        is_valid_template(template),
        F.array_join(F.transform(tokens, translate_token), ""),
    )


def fill_template(pattern: Column, start: Column, end: Column) -> Column:
    """Substitute ``start`` and ``end`` into a format string from :func:`template_format`."""
    return F.printf(pattern, start, end)
