"""Tests for publishing to topics and consuming from saved offsets."""

import json
from collections import defaultdict

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.parallel import side_by_side
from tests.rows import BASE_TIME, create_df, make_message, values
from tillstream import schemas
from tillstream.plans.app_log import page_topic_publish, read_from_saved_offsets
from tillstream.sources import topics
from tillstream.sources.catalog import read_table, stream_table
from tillstream.sources.positions import kafka_starting_offsets
from tillstream.streaming.consumer import ConsumerOutput, start_consumer
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.warehouse.app_log import PAGE_TOPIC, decode_page_messages

pytestmark = side_by_side


def test_page_views_round_trip_and_are_published_once(spark, odd_dir, output):
    page_topic_publish(spark, odd_dir, output=output)
    published = page_topic_publish(spark, odd_dir, output=output).collect()
    views = {
        view["arrival_no"]: view for view in generate_edge_case_tables()["page_log"]
    }
    assert sorted(message.arrival_no for message in published) == list(views)
    for message in published:
        view = views[message.arrival_no]
        fields = {
            name: view[name]
            for name in schemas.PAGE_VIEW.names
            if view.get(name) is not None
        }
        fields["sourceType"] = fields.pop("source_type")
        assert json.loads(message.msg_value) == fields
        assert message.field_count == len(fields)
        assert (message.topic, message.msg_key) == (PAGE_TOPIC, view["mid"])

    decoded_df = decode_page_messages(
        topics.FolderTopics(spark, output, True).read(PAGE_TOPIC)
    )
    original_df = read_table(spark, odd_dir, "page_log")
    assert values(decoded_df, *schemas.PAGE_VIEW.names) == values(
        original_df, *schemas.PAGE_VIEW.names
    )


@pytest.mark.parametrize("keyed", [True, False])
def test_each_key_maps_to_one_partition_and_null_keys_use_all(spark, odd_dir, keyed):
    partitions_by_key = defaultdict(set)
    for message in page_topic_publish(
        spark, odd_dir, partitions=4, keyed=keyed
    ).collect():
        partitions_by_key[message.msg_key].add(message.msg_partition)
    assert partitions_by_key.pop(None) == {0, 1, 2, 3}
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())
    assert (len(set().union(*partitions_by_key.values())) > 1) == keyed


def make_consumer_offset(
    partition: int, next_offset: int, group: str = "readers"
) -> dict:
    return dict(
        zip(schemas.CONSUMER_OFFSET.names, (group, "RAW", partition, next_offset))
    )


def test_consumer_starts_from_saved_offsets_and_resumes_after_restart(
    spark, data, output
):
    def deliver(*partition_offsets):
        data.deliver(
            log_messages=[
                make_message("", msg_partition=p, msg_offset=o)
                for p, o in partition_offsets
            ]
        )

    def consume():
        consumed_df = read_from_saved_offsets(
            spark, data.path, "RAW", "readers", output=output
        )
        return values(consumed_df, *schemas.MESSAGE_ID.names)

    data.deliver(
        saved_offsets=[
            make_consumer_offset(0, 3),
            make_consumer_offset(5, 1),
            make_consumer_offset(1, 0, "others"),
        ]
    )
    deliver((0, 2), (0, 4), (1, 7))
    assert consume() == [(0, 4)]
    deliver((0, 9), (1, 8), (2, 0))
    assert consume() == [(0, 4), (0, 9), (1, 8), (2, 0)]
    offsets_df = ConsumerOutput(spark, output).positions.read()
    assert values(offsets_df, "msg_partition", "next_offset") == [
        (0, 10),
        (1, 9),
        (2, 1),
        (5, 1),
    ]

    restart_output = ConsumerOutput(spark, f"{output}/again")
    messages_df = stream_table(spark, data.path, "log_messages")
    start_consumer(
        messages_df,
        "RAW",
        "readers",
        offsets_df,
        restart_output,
        f"{output}/new_checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    assert values(restart_output.messages.read()) == []


def test_saved_offsets_convert_to_kafka_starting_offsets(spark):
    saved_offsets_df = create_df(
        spark,
        schemas.CONSUMER_OFFSET,
        [make_consumer_offset(1, 40), make_consumer_offset(0, 7, "others")],
    )
    offsets = kafka_starting_offsets(saved_offsets_df, "RAW", "readers", partitions=2)
    assert json.loads(offsets) == {"RAW": {"0": -1, "1": 40}}


def test_kafka_records_round_trip_through_messages(spark):
    records_df = create_df(
        spark,
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
        [(None, "手机".encode(), "RAW", 3, 12, BASE_TIME)],
    )
    messages_df = topics.from_kafka_records(records_df)
    assert messages_df.schema.simpleString() == schemas.MESSAGE.simpleString()
    assert topics.to_kafka_records(messages_df).first().asDict() == {
        "topic": "RAW",
        "key": None,
        "value": "手机",
    }


def test_open_topics_selects_backend_from_location(spark, output):
    assert topics.open_topics(spark, "kafka://a:1,b:2") == topics.KafkaTopics(
        spark, "a:1,b:2"
    )
    assert isinstance(topics.open_topics(spark, output), topics.FolderTopics)
