"""Normalize error messages so that similar failures can be grouped."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regexes for common database and Spark failure causes in English, German, French and Spanish.
CAUSE_PHRASES = {
    "timeout": "timed? ?out|deadline|zeitüberschreitung|zeitlimit|délai|tiempo de espera",
    "disconnect": "was reset|reset by|broken pipe|zurückgesetzt|réinitialisée|restablecida",
    "memory": "out of memory|outofmemory|heap space|speicher|mémoire|memoria",
    "conflict": "conflict|deadlock|konflikt|verklemmung|conflit|interblocage",
    "capacity": "too many|zu viele|trop de|demasiad",
    "permission": "permission denied|access denied|keine berechtigung|refusé|denegado",
    "storage": "disk full|no space left|kein platz|disque plein|disco lleno",
}

# Stop words in the same languages, which do not help identify a cause.
_STOP_WORDS = "a after an and at beim by de der des die du el en for from in is la le no of on the to von was"

# An indented Java or Python stack frame, which gives an error's location but not its cause.
_STACK_FRAME = r'(?m)^[ \t]++(?:at |file "|\.\.\. [0-9]).*+'

# A token containing a digit, such as a count, ID, timestamp or numbered hostname.
_VALUE_TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def error_signature(error: Column) -> Column:
    """Return the trimmed first line with ASCII letters lowercased and numbers masked as ``#``."""
    first_line = F.trim(F.substring_index(error, "\n", 1))
    lowercased = F.translate(first_line, ascii_uppercase, ascii_lowercase)
    return F.regexp_replace(lowercased, "[0-9]+", "#")


def error_pattern(error: Column) -> Column:
    """Normalize a message to one lowercase line, removing stack frames and masking values as ``#``.

    Unlike :func:`error_signature`, this keeps later lines, where a wrapped exception reports its
    root cause.
    """
    message = F.regexp_replace(F.lower(error), _STACK_FRAME, "")
    return F.trim(
        F.regexp_replace(F.regexp_replace(message, _VALUE_TOKEN, "#"), r"\s+", " ")
    )


def extract_cause_terms(pattern: Column) -> Column:
    """Return a ``<cause>`` term for each known cause in the pattern, in any supported language."""
    matches = [
        F.when(pattern.rlike(regex), f"<{cause}>")
        for cause, regex in CAUSE_PHRASES.items()
    ]
    return F.array_compact(F.array(*matches))


def extract_word_terms(pattern: Column) -> Column:
    """Return the pattern's distinct words, excluding stop words and qualifiers of dotted names."""
    unqualified = F.regexp_replace(pattern, r"(?<![\w-])[\w-]++\.(?=\w)", "")
    words = F.regexp_extract_all(unqualified, F.lit(r"\p{L}++"), 0)
    return F.array_except(words, F.lit(_STOP_WORDS.split()))
