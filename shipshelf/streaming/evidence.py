"""A deduplicated store of all evidence reported for each preview."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from shipshelf.operators.ranking import last_per_group
from shipshelf.sources.folders import Folder
from shipshelf.sources.stored import StoredTable
from shipshelf.streaming.runner import LiveView

_KEY = ["preview", "evidence_id"]
_CONTENT_COLUMNS = ["type", "source", "resource", "message"]


class EvidenceStore(LiveView):
    """Evidence items deduplicated by preview and evidence ID, with no limit on the time between duplicates."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._items = StoredTable(
            folder / "items",
            ", ".join(f"{name} string" for name in _KEY + _CONTENT_COLUMNS),
            _KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        items = stream.select("preview", inline("evidence")).withColumnRenamed(
            "id", "evidence_id"
        )
        return items.dropna(subset=_KEY).select(*_KEY, *_CONTENT_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._items.append_new(last_per_group(batch, _KEY, _CONTENT_COLUMNS))

    def read(self) -> DataFrame:
        return self._items.read()
