"""A chat template that delimits turns and prevents special-token injection through texts or roles.

A turn is `<|im_start|>role\\ntext<|im_end|>\\n`. Text is escaped by adding a backslash after every `<` that is followed
by zero or more backslashes and a `|`. This neutralises special tokens and leaves all other text unchanged. Roles are
URL-encoded. Both encodings are reversed losslessly when the turns are parsed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array with the `role` and `text` of each turn."""
    return F.zip_with(
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), 1),
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), 2),
        lambda role, text: F.struct(
            F.url_decode(role).alias("role"),
            unescape_special_tokens(text).alias("text"),
        ),
    )


def extract_loss_targets(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape_special_tokens(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )
