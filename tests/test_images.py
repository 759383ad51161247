"""Image matching by file name and base64 without line breaks."""

import base64

from stockshift.sources.images import attach_product_images, image_scan, set_template_images

SCHEMA = "path string, length long, content binary"


def test_image_scan_and_attach(spark):
    big = bytes(range(256)) * 2
    files = spark.createDataFrame([
        ("file:/img/b/101.jpg", len(big), big),
        ("file:/img/a/101.jpg", 3, b"abc"),
        ("file:/img/a/0102.jpg", 3, b"xyz"),
        ("file:/img/a/103.JPG", 3, b"xyz"),
        ("file:/img/a/104.jpeg", 3, b"xyz"),
        ("file:/img/a/IMG_105.jpg", 3, b"xyz"),
        ("file:/img/a/106.jpg", 0, b""),
        ("file:/img/a/999.jpg", 3, b"zzz"),
    ], SCHEMA)
    scanned = sorted((r["path"], r["id"]) for r in image_scan(files).collect())
    assert scanned == [("file:/img/a/0102.jpg", 102), ("file:/img/a/101.jpg", 101),
                       ("file:/img/a/999.jpg", 999), ("file:/img/b/101.jpg", 101)]
    products = spark.createDataFrame([(101,), (102,), (107,)], "id long")
    got = {r["id"]: r for r in attach_product_images(products, files).collect()}
    assert set(got) == {101}
    assert got[101]["path"] == "file:/img/a/101.jpg"
    assert got[101]["image"] == base64.b64encode(b"abc").decode()
    big_files = spark.createDataFrame([("file:/x/101.jpg", len(big), big)], SCHEMA)
    enc = attach_product_images(products, big_files).first()["image"]
    assert enc == base64.b64encode(big).decode() and "\n" not in enc and "\r" not in enc
    templates = spark.createDataFrame([(101, "A"), (107, "B")], "id long, name string")
    t = {r["id"]: r["image"] for r in set_template_images(templates, attach_product_images(products, files)).collect()}
    assert t == {101: base64.b64encode(b"abc").decode(), 107: None}
