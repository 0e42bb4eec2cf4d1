import pytest


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test with default settings, then without automatic broadcast joins or partition coalescing."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
