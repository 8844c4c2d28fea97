"""Read ARC and WARC web archives, and convert ARC to WARC."""

from farehouse.llm.archives.jobs import (
    convert_arc_to_warc,
    read_arc,
    read_warc,
    resolve_revisits,
)

__all__ = ["convert_arc_to_warc", "read_arc", "read_warc", "resolve_revisits"]
