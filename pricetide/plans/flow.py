"""End-to-end price pipeline, from search responses to the fact table."""

from pyspark.sql import DataFrame

from pricetide.ingest.batches import filter_completed_batch_events
from pricetide.ingest.producer import publish
from pricetide.plans.build import WarehouseRun
from pricetide.quality.checks import ChecksFailed
from pricetide.sources.scratch import step_scratch
from pricetide.sources.topics import Topic
from pricetide.streaming.consumer import Consumer
from pricetide.warehouse.staging import stage
from pricetide.warehouse.stored import Warehouse


def run_flow(
    responses: DataFrame,
    topic: Topic,
    consumer: Consumer,
    warehouse: Warehouse,
    batch_id: str | None = None,
) -> int:
    """Publish the responses, consume the topic, load the completed batches, and return the number of new facts.

    Raises ``ChecksFailed`` if the number of new facts differs from the number of landed messages not previously loaded.
    """
    initial_fact_count = warehouse.facts.count()
    with step_scratch(warehouse.spark):
        publish(responses, topic, batch_id)
    consumer.run(topic)
    if not consumer.raw.exists():
        return 0

    WarehouseRun(warehouse, consumer.raw, consumer.control).build()

    expected_new_facts = (
        filter_completed_batch_events(
            stage(consumer.raw.read()), consumer.control.read()
        ).count()
        - initial_fact_count
    )
    actual_new_facts = warehouse.facts.count() - initial_fact_count
    if actual_new_facts != expected_new_facts:
        raise ChecksFailed(
            {
                "facts_grew_by_landed_messages": abs(
                    expected_new_facts - actual_new_facts
                )
            }
        )
    return actual_new_facts
