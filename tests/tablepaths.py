"""Where the test tables are: the folder named by TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)
