"""Regular expressions for parsing delimited text, with the same behaviour in Java and Python.

A quote opens a quoted field only at the start of a field, and is escaped by doubling. Lines end in LF or
CRLF, and empty lines are skipped. No pattern can backtrack, so all run in linear time.
"""

# In order of preference.
SEPARATORS = (";", ",", "|", "\t")
FALLBACK_ENCODING = "ISO-8859-1"

# Placeholders for a file's separator and the maximum number of separators per record (empty for no limit).
SEPARATOR_PLACEHOLDER = "<separator>"
MAX_REPEATS_PLACEHOLDER = "<most>"

BLANK_LINES = r"(?:\r?\n)*+"
QUOTED_CONTENT = '(?>[^"]*)(?:""[^"]*)*+'

_END_OF_INPUT = r"(?![\s\S])"
_FIELD = rf'(?:"{QUOTED_CONTENT}"|(?!"))(?>[^{SEPARATOR_PLACEHOLDER}\r\n]*)(?:\r(?!\n)[^{SEPARATOR_PLACEHOLDER}\r\n]*)*+'

RECORD = rf"(?!{_END_OF_INPUT}){_FIELD}(?:[{SEPARATOR_PLACEHOLDER}]{_FIELD}){{0,{MAX_REPEATS_PLACEHOLDER}}}+"
RECORD_END = rf"(?:(?:\r?\n)++|{_END_OF_INPUT})"
# Matches each field of a record. The record must be prefixed with a separator.
NEXT_FIELD = (
    rf'[{SEPARATOR_PLACEHOLDER}]((?:"{QUOTED_CONTENT}"?+)?+[^{SEPARATOR_PLACEHOLDER}]*)'
)

# Used for separator detection, so a field can start after any candidate separator.
QUOTED_FIELD = rf'(?<![^{"".join(SEPARATORS)}\n])"{QUOTED_CONTENT}"?+'
FIRST_RECORD = rf"\A{BLANK_LINES}((?:{QUOTED_FIELD}|[^\n])*+)"
