"""Image format detection based on magic bytes. Images are never decoded."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, substring, when


def image_format(content: Column) -> Column:
    """Return `jpeg`, `png`, `gif`, `webp` or `other`; `empty` for zero bytes and `unreadable` for null."""

    def has_signature(signature: bytes, position: int = 1) -> Column:
        return substring(content, position, len(signature)) == lit(signature)

    return (
        when(content.isNull(), "unreadable")
        .when(length(content) == 0, "empty")
        .when(has_signature(b"\xff\xd8\xff"), "jpeg")
        .when(has_signature(b"\x89PNG\r\n\x1a\n"), "png")
        .when(has_signature(b"GIF87a") | has_signature(b"GIF89a"), "gif")
        .when(has_signature(b"RIFF") & has_signature(b"WEBP", 9), "webp")
        .otherwise("other")
    )


def is_truncated_jpeg(content: Column) -> Column:
    """Check whether the content has a JPEG signature but no trailing end-of-image marker."""
    return (image_format(content) == "jpeg") & (
        substring(content, -2, 2) != lit(b"\xff\xd9")
    )
