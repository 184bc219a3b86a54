"""Onboard an entity that has no contract yet."""

from pyspark.sql import SparkSession

from shelfmark.contracts import Contract, ContractError
from shelfmark.jobs.ingest import LoadReport, load_partitioned
from shelfmark.jobs.profile import generate_contracts
from shelfmark.sources.contract_files import read_contract
from shelfmark.sources.files import FileSystemClient, name_of


def onboard_entity(
    spark: SparkSession,
    source: str,
    target: str,
    contracts: str,
    quarantine: str | None = None,
) -> tuple[Contract, LoadReport]:
    """Generate a contract file in the `contracts` folder, then use it to load the download.

    The contract is read back from its file so that this load behaves exactly like later ones. If
    the file already exists, it is used unchanged and the load resumes.
    """
    path = f"{contracts}/{name_of(source)}.json"
    if (
        not FileSystemClient(spark).exists(path)
        and not generate_contracts(spark, source, contracts).paths
    ):
        raise ContractError(f"The sampled records of {source} have no usable field")
    contract = read_contract(spark, path)
    return contract, load_partitioned(spark, source, target, contract, quarantine)
