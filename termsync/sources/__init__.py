"""Reading and writing tables."""

from termsync.sources.tables import Tables, read_table
from termsync.sources.workspace import new_work_dir, shared_dir

__all__ = ["Tables", "read_table", "new_work_dir", "shared_dir"]
