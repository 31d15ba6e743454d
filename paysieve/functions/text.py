"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept.

    ``F.trim`` without a character set removes only ASCII spaces, which
    leaves tabs and no-break spaces around account numbers.

    Trimming with a character set looks at every character of the text.  Most
    texts begin and end with a visible ASCII character and are returned as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    last = F.substring(c, -1, 1)
    bare = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))
