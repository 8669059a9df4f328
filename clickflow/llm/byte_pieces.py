"""Cut a text where byte-level pre-tokenisation may be done part by part."""

import re

# A blank followed by white space or the end belongs to a longer run of white space.
_LONG_GAP = re.compile(r" (?:\s|\Z)")


def byte_pieces(text: str) -> list[str]:
    """Parts of ``text`` whose ids, put together, are the ids of the text.

    Words take one leading blank with them, so a text may be cut before any
    blank that a word follows.  Texts with longer gaps stay whole.
    """
    if not text:
        return []
    if _LONG_GAP.search(text):
        return _around_gaps(text)
    first, *rest = text.split(" ")
    pieces = [" " + x for x in rest]
    return [first, *pieces] if first else pieces


def _around_gaps(text: str) -> list[str]:
    return [x for x in re.split(r"(?= \S)", text) if x]
