import pyarrow as pa

from hourbook.llm import packing


def test_long_columns_are_encoded_in_short_runs(monkeypatch):
    runs = []

    class Recorder:
        def encode(self, texts):
            runs.append(texts.nbytes)
            return pa.array([[2]] * len(texts), pa.list_(pa.int32()))

    monkeypatch.setattr(packing, "codec", lambda definition: Recorder())
    texts = pa.array(["a" * 1_000_000] * 12)
    assert len(packing.encoded_pieces(texts, "", 4096, 1)) == 12
    assert max(runs) < 5_000_000
