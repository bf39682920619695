import re
from collections import Counter
from pathlib import Path

import pytest
from postscope.operators.sharing import replace_identities
from postscope.plans import jobs

SECRET = "made up for this test"
MENTION = re.compile("@([A-Za-z0-9_]+)")


def test_texts_and_handles(spark):
    # Posts made up for this test.
    rows = [("1", "7", "ann", "bob", "hi @bob,@Bob (@ann) @ @é x@y.z @@ann"), ("1", None, "Bob", "NA", "@bob"), ("7", "1", "", None, "none")]
    posts = spark.createDataFrame(rows, "tweet_id string, user_id_str string, screen_name string, in_reply_to_screen_name string, text string")
    a, b, c = replace_identities(posts, SECRET).collect()
    ann, bob, other = a.screen_name, a.in_reply_to_screen_name, b.screen_name
    y = MENTION.findall(a.text)[3]
    assert a.text == f"hi @{bob},@{other} (@{ann}) @ @é x@{y}.z @@{ann}" and b.text == f"@{bob}" and c.text == "none"
    assert len({ann, bob, other, y, c.screen_name, a.tweet_id, a.user_id_str, c.tweet_id, c.user_id_str}) == 9
    assert a.tweet_id == b.tweet_id and b.user_id_str is None and b.in_reply_to_screen_name == "NA" and c.in_reply_to_screen_name is None
    assert replace_identities(posts, SECRET + "!").first().screen_name != ann
    with pytest.raises(ValueError):
        replace_identities(posts, "short")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_copy_keeps_every_count(spark, data_root, folder):
    real, copy = (query(spark, f"{data_root}/{folder}").collect() for query in (jobs.clean_posts, jobs.share_posts))
    same = ["created_at", "hashtags", "retweet_count", "favorite_count", "source", "retweeted", "lang", "place_name", "day"]
    rows = lambda posts: Counter((*[r[c] for c in same], MENTION.sub("@", r.text)) for r in posts)
    assert rows(real) == rows(copy)
    for column in ("tweet_id", "user_id_str", "screen_name", "in_reply_to_screen_name"):
        counts = [Counter(r[column] for r in posts) for posts in (real, copy)]
        assert sorted(counts[0].values()) == sorted(counts[1].values())
        assert set(counts[0]) & set(counts[1]) <= {None, "NA"}
    named = [sorted(Counter(name for r in posts for name in MENTION.findall(r.text)).values()) for posts in (real, copy)]
    assert named[0] == named[1]
