"""Jobs that restore, read, export and clean the stored user table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rosterflow.learning import people
from rosterflow.learning.account_matching import (
    build_pair_features,
    fit_match_model,
    assign_pair_splits,
)
from rosterflow.learning.holdout import evaluate
from rosterflow.operators import accounts
from rosterflow.operators.messages import decode_messages, message_text
from rosterflow.operators.publishing import user_messages
from rosterflow.sources import catalog
from rosterflow.sources.batch_folder import generate_batch_name
from rosterflow.sources.datasets import input_path, read_input
from rosterflow.sources.splits import repartition_for_parsing
from rosterflow.sources.topics import FolderTopic
from rosterflow.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def provision_user_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create the user table, restore a backup into it, then reprovision it as on every startup."""
    table_name = catalog.allocate_scratch_table_name(spark)
    location = location or new_scratch_path(spark, "users")
    catalog.provision(spark, location, table_name).restore(_read_users(spark, data_dir))
    catalog.provision(spark, location, table_name)
    return catalog.read_user_table(spark, table_name)


def preview_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten users through SQL as a quick sanity check of a load."""
    table_name = catalog.allocate_scratch_table_name(spark)
    catalog.register_parquet_files(
        spark, input_path(data_dir, "stored_users"), table_name
    )
    return catalog.preview(spark, table_name)


def serialize_user_messages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Republish the stored users to a topic and return each message's JSON payload.

    Payloads use the publisher's wire format, and stored ids are preserved.
    """
    topic = FolderTopic(spark, location or new_scratch_path(spark, "topic"))
    topic.send(
        user_messages(repartition_for_parsing(_read_users(spark, data_dir), "id")),
        generate_batch_name(),
    )
    return decode_messages(topic.read(), fields=()).select(
        "id", message_text().alias("json_text")
    )


def profile_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each profile field to check a load too large to inspect manually.

    Reports null, blank and exact distinct counts, the maximum length and the most frequent value.
    """
    return accounts.compute_field_stats(_read_users(spark, data_dir))


def export_typed_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export users for analysts with date strings parsed into timestamps.

    ``date_status`` is ``missing``, ``unreadable``, ``reversed`` (registered before birth) or ``ok``.
    """
    return materialize(
        accounts.parse_user_dates(_read_users(spark, data_dir)), "typed-users", location
    )


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users stored under multiple ids due to republishing, and select the id to keep.

    Accounts are duplicates if all 11 profile fields are equal; the oldest account is kept.
    """
    return accounts.find_duplicate_accounts(_read_users(spark, data_dir))


def link_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into connected components linked by shared emails and phone numbers.

    Each account gets its cluster's minimum id and size. Unlinked accounts form singleton clusters.
    """
    return accounts.cluster_by_contact(_read_users(spark, data_dir))


def learn_account_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate duplicate pairs with a model trained on the labeled pairs.

    Every fifth pair is held out from training, and the holdout errors are logged.
    """
    pairs = read_input(spark, data_dir, "account_pairs")
    pair_features = materialize(
        build_pair_features(pairs, _read_users(spark, data_dir)), "compared-pairs"
    )
    scored_pairs = fit_match_model(pair_features).score(pair_features)
    log.info("match model: %s", evaluate(scored_pairs, "same_person", "predicted"))
    return scored_pairs.select("pair_id", "data_split", "score", "predicted")


def consolidate_people(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Resolve accounts to people with the trained match model and merge their profiles.

    Writes the ``people`` and ``accounts`` tables under ``location`` and returns each account with
    its person's profile. The model is fit on the training pairs only; holdout errors are logged.
    """
    users = _read_users(spark, data_dir)
    pairs = read_input(spark, data_dir, "account_pairs")
    location = location or new_scratch_path(spark, "people")
    model = fit_match_model(build_pair_features(pairs, users))
    person_mapping = materialize(
        people.assign_person_ids(users, model), "accounts", f"{location}/accounts"
    )
    profiles = materialize(
        people.merge_profiles(users, person_mapping), "people", f"{location}/people"
    )
    predictions = people.predict_pair_matches(assign_pair_splits(pairs), person_mapping)
    log.info("people: %s", evaluate(predictions, "same_person", "predicted"))
    return person_mapping.join(profiles, "person_id").select("id", *profiles.columns)


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_users")
