"""Access to the cluster's shared storage from Python tasks."""

from urllib.parse import quote

from pyarrow.fs import FileSystem

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
