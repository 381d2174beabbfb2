import pytest


@pytest.fixture(params=["sf0.01", "odd"])
def corpus_dir(request, data_root) -> str:
    """Parametrize over the sample dataset and its copy with edge-case rows."""
    if not (data_root / request.param).is_dir():
        pytest.skip("this data folder has no copy with odd rows")
    return str(data_root / request.param)
