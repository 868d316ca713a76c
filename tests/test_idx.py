import datetime as dt
import gzip
import struct

import numpy as np

from shardfit.operators import mlp
from shardfit.operators import mlp_kernels as K


def _images(n, seed):
    rng = np.random.default_rng(seed)
    px = rng.integers(0, 256, (n, 784), dtype=np.uint8)
    return px, struct.pack(">iiii", 2051, n, 28, 28) + px.tobytes()


def _labels(labels):
    return struct.pack(">ii", 2049, len(labels)) + bytes(labels)


def _files(spark):
    # made-up digit files for the test: good pairs, a raw (ungzipped) images file,
    # a truncated gzip stream, wrong magic, a short labels file, a byte copy, an orphan
    px_a, img_a = _images(5, 1)
    px_b, img_b = _images(3, 2)
    _, img_c = _images(4, 3)
    good_a = gzip.compress(img_a)
    files = {
        "/d/a/images-idx3-ubyte.gz": good_a,
        "/d/a/labels-idx1-ubyte.gz": gzip.compress(_labels([1, 2, 3, 4, 200])),
        "/d/b/images-idx3-ubyte": img_b,
        "/d/b/labels-idx1-ubyte.gz": gzip.compress(_labels([7, 8, 9])),
        "/d/c/images-idx3-ubyte.gz": gzip.compress(img_c)[:-30],
        "/d/c/labels-idx1-ubyte.gz": gzip.compress(_labels([0, 0, 0, 0])),
        "/d/e/images-idx3-ubyte.gz": gzip.compress(_labels([1, 2])),
        "/d/e/labels-idx1-ubyte.gz": gzip.compress(_labels([1, 2])),
        "/d/f/images-idx3-ubyte.gz": gzip.compress(_images(4, 5)[1]),
        "/d/f/labels-idx1-ubyte.gz": gzip.compress(_labels([1, 2, 3])),
        "/d/copy/a/images-idx3-ubyte.gz": good_a,
        "/d/orphan/labels-idx1-ubyte.gz": gzip.compress(_labels([5])),
    }
    when = dt.datetime(2026, 3, 1)
    rows = [(p, when, len(c), bytearray(c)) for p, c in files.items()]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    return df, px_a, px_b


def test_equally_probable_digits(spark):
    p = {k: np.zeros(s) for k, s in K.shapes(4, 2, 3).items()}
    rows = spark.createDataFrame([(1, [0.0] * 4)], "id long, features array<double>")
    assert [(r.digit, round(r.probability, 9)) for r in mlp.classify(rows, p, "id").collect()] == [(0, 0.333333333)]
