"""Mirror a relational database into Spark tables and keep the mirror current."""

from tablemirror.session import build_session
from tablemirror.sources.base import SourceTable
from tablemirror.sources.export import ParquetExport
from tablemirror.storage import Scratch
from tablemirror.tables.database import Mirror
from tablemirror.tables.layout import Layout
from tablemirror.tables.table import MirrorTable

__all__ = [
    "Layout",
    "Mirror",
    "MirrorTable",
    "ParquetExport",
    "Scratch",
    "SourceTable",
    "build_session",
]
