import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class _PackageBlockingUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "evenkeel"
        ), f"A task would have to import {module}."
        return super().find_class(module, name)


@pytest.fixture
def bare_executors(monkeypatch):
    """Fail if task code cannot be unpickled on executors without this package installed."""
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_load(serializer, value) -> bytes:
        data = original_dumps(serializer, value)
        # Large closures are pickled a second time, as a broadcast that only a worker can load.
        if not isinstance(value, Broadcast):
            _PackageBlockingUnpickler(io.BytesIO(data)).load()
        return data

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dump_and_load)
