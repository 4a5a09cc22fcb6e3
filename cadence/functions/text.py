"""Text cleaning and repair of artist and song names, as native expressions.

Producers send names with backslash escapes (``Caf\\303\\251``), as Latin-1
mojibake (``CafÃ©``) or wrapped in double quotes.  ``repair_text`` undoes
all three without leaving the JVM: the text is split into characters and
escape tokens, each token becomes one byte, and the bytes are read back as
UTF-8.  Rows of plain ASCII without a backslash take a short path.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token per character, or a backslash with what it escapes: one to three
# octal digits, \xhh, \uhhhh, \Uhhhhhhhh, \N{name}, or any single character.
# A lone trailing backslash is a token of its own.
_TOKEN = r"(?s)\\(?:[0-7]{1,3}|N\{[^}]*\}|x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|.)?|."

# Single-letter escapes and the byte each one stands for.
_LETTER_ESCAPES = {
    "a": 7,
    "b": 8,
    "f": 12,
    "n": 10,
    "r": 13,
    "t": 9,
    "v": 11,
    "\\": 92,
    '"': 34,
    "'": 39,
}

# Unicode's aliases of the characters up to U+00FF, most of which have no name of their own.
_ALIASES = """
NULL, NUL, START OF HEADING, SOH, START OF TEXT, STX, END OF TEXT, ETX, END OF TRANSMISSION, EOT, ENQUIRY, ENQ,
ACKNOWLEDGE, ACK, ALERT, BEL, BACKSPACE, BS, CHARACTER TABULATION, HORIZONTAL TABULATION, HT, TAB, LINE FEED, NEW LINE,
END OF LINE, LF, NL, EOL, LINE TABULATION, VERTICAL TABULATION, VT, FORM FEED, FF, CARRIAGE RETURN, CR, SHIFT OUT,
LOCKING-SHIFT ONE, SO, SHIFT IN, LOCKING-SHIFT ZERO, SI, DATA LINK ESCAPE, DLE, DEVICE CONTROL ONE, DC1,
DEVICE CONTROL TWO, DC2, DEVICE CONTROL THREE, DC3, DEVICE CONTROL FOUR, DC4, NEGATIVE ACKNOWLEDGE, NAK,
SYNCHRONOUS IDLE, SYN, END OF TRANSMISSION BLOCK, ETB, CANCEL, CAN, END OF MEDIUM, EOM, EM, SUBSTITUTE, SUB, ESCAPE, ESC,
INFORMATION SEPARATOR FOUR, FILE SEPARATOR, FS, INFORMATION SEPARATOR THREE, GROUP SEPARATOR, GS,
INFORMATION SEPARATOR TWO, RECORD SEPARATOR, RS, INFORMATION SEPARATOR ONE, UNIT SEPARATOR, US, SP, DELETE, DEL,
PADDING CHARACTER, PAD, HIGH OCTET PRESET, HOP, BREAK PERMITTED HERE, BPH, NO BREAK HERE, NBH, INDEX, IND, NEXT LINE, NEL,
START OF SELECTED AREA, SSA, END OF SELECTED AREA, ESA, CHARACTER TABULATION SET, HORIZONTAL TABULATION SET, HTS,
CHARACTER TABULATION WITH JUSTIFICATION, HORIZONTAL TABULATION WITH JUSTIFICATION, HTJ, LINE TABULATION SET,
VERTICAL TABULATION SET, VTS, PARTIAL LINE FORWARD, PARTIAL LINE DOWN, PLD, PARTIAL LINE BACKWARD, PARTIAL LINE UP, PLU,
REVERSE LINE FEED, REVERSE INDEX, RI, SINGLE SHIFT TWO, SINGLE-SHIFT-2, SS2, SINGLE SHIFT THREE, SINGLE-SHIFT-3, SS3,
DEVICE CONTROL STRING, DCS, PRIVATE USE ONE, PRIVATE USE-1, PU1, PRIVATE USE TWO, PRIVATE USE-2, PU2, SET TRANSMIT STATE,
STS, CANCEL CHARACTER, CCH, MESSAGE WAITING, MW, START OF GUARDED AREA, START OF PROTECTED AREA, SPA, END OF GUARDED AREA,
END OF PROTECTED AREA, EPA, START OF STRING, SOS, SINGLE GRAPHIC CHARACTER INTRODUCER, SGC, SINGLE CHARACTER INTRODUCER,
SCI, CONTROL SEQUENCE INTRODUCER, CSI, STRING TERMINATOR, ST, OPERATING SYSTEM COMMAND, OSC, PRIVACY MESSAGE, PM,
APPLICATION PROGRAM COMMAND, APC, NBSP, SHY
"""


def _named_characters() -> str:
    """Every name and alias of a character up to U+00FF with its code, as NAME=code pairs."""
    names = [unicodedata.name(chr(code), "") for code in range(256)] + [" ".join(a.split()) for a in _ALIASES.split(",")]
    return ";".join(f"{name}={ord(unicodedata.lookup(name))}" for name in names if name)


# Marker for a token that cannot become one byte; it is not a hex digit.
_BAD = "XX"

# Plain ASCII without a backslash: decoding would not change it.
_PLAIN = r"^[\x00-\x5B\x5D-\x7F]*$"


def clean_name(col: Column | str) -> Column:
    """Delete every double quote and backslash; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, '"\\', "")


def _byte_hex(code: Column) -> Column:
    """A code point as two hex digits, or the marker above U+00FF."""
    return F.when(code.isNull() | (code > 255), F.lit(_BAD)).otherwise(
        F.lpad(F.hex(code), 2, "0")
    )


def _token_hex(t: Column) -> Column:
    """Hex of the byte(s) a token stands for, or the marker if it has none."""
    after = F.substring(t, 2, 1)
    digits = F.substring(t, 2, 9)
    hexdigits = F.substring(t, 3, 8)
    named = F.str_to_map(F.lit(_named_characters()), F.lit(";"), F.lit("="))
    letter = None
    for ch, code in _LETTER_ESCAPES.items():
        cond = after == F.lit(ch)
        letter = F.when(cond, F.lit(code)) if letter is None else letter.when(cond, F.lit(code))
    return (
        F.when(F.length(t) == 1, F.when(t == "\\", F.lit(_BAD)).otherwise(_byte_hex(F.ascii(t))))
        .when(t.rlike(r"^\\[0-7]{1,3}$"), _byte_hex(F.conv(digits, 8, 10).cast("int")))
        .when(t.rlike(r"^\\[xuU][0-9A-Fa-f]+$"), _byte_hex(F.conv(hexdigits, 16, 10).cast("long")))
        # All other names stand for higher characters, or for none.
        .when(t.startswith("\\N{"), _byte_hex(F.try_element_at(named, F.upper(F.substring(t, 4, F.length(t) - 4))).cast("int")))
        # \x, \u, \U without enough hex digits, and \N without a name, are malformed escapes.
        .when(after.isin("x", "u", "U", "N"), F.lit(_BAD))
        .when(after == "\n", F.lit(""))
        .when(after.isin(*_LETTER_ESCAPES), _byte_hex(letter))
        # Any other escaped character stays as a backslash and itself.
        .otherwise(F.concat(F.lit("5C"), _byte_hex(F.ascii(after))))
    )


def repair_text(col: Column | str) -> Column:
    """Resolve backslash escapes, reread the bytes as UTF-8, strip edge quotes.

    NULL and the empty string pass through.  Where the text cannot be
    repaired (a malformed escape, a character above U+00FF, or bytes that
    are not UTF-8) the result is the input less its leading and trailing
    double quotes, so no row ever fails.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(c, F.lit(_TOKEN), 0)
    hexed = F.array_join(F.transform(tokens, _token_hex), "")
    decoded = F.unhex(hexed).cast("string")
    repairable = (F.instr(hexed, "X") == 0) & F.is_valid_utf8(decoded)
    return (
        F.when(c.isNull() | (c == ""), c)
        .when(c.rlike(_PLAIN), F.btrim(c, F.lit('"')))
        .when(repairable, F.btrim(decoded, F.lit('"')))
        .otherwise(F.btrim(c, F.lit('"')))
    )
