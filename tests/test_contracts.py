import pytest

from shelfmark.contracts import Contract, ContractError, Field
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.contract_files import (
    contracts_from_rows,
    contracts_to_rows,
    read_contract,
    read_contracts,
    write_contracts,
)


@pytest.mark.parametrize(
    "name", ["", None, "1a", "a b", "a-b", "a.b", "größe", "a\n", "a`, b"]
)
def test_rejects_invalid_field_names(name):
    with pytest.raises(ContractError, match="invalid name"):
        Contract("works", (Field(name, "str"),))


@pytest.mark.parametrize("field_type", ["", None, "INT", " int", "string", "date"])
def test_rejects_invalid_field_types(field_type):
    with pytest.raises(ContractError, match="invalid type"):
        Contract.of("works", id=field_type)


def test_rejects_empty_contracts_and_duplicate_fields():
    with pytest.raises(ContractError, match="no fields"):
        Contract.of("works")
    with pytest.raises(ContractError, match="twice"):
        Contract.of("works", id="str").extended(id="int")


@pytest.mark.parametrize(
    "text", ["", "[]", '{"entity": "a"}', '{"entity": "a", "fields": []}']
)
def test_from_json_rejects_invalid_contracts(text):
    with pytest.raises(ContractError):
        Contract.from_json(text)


@pytest.mark.parametrize(
    ("entity", "name"), [("work-types", "WORK_TYPES_SCHEMA"), ("3d.é", "_3D___SCHEMA")]
)
def test_name_is_an_upper_case_identifier(entity, name):
    assert Contract.of(entity, id="str").name == name


def test_schema_evolution_only_allows_adding_fields():
    previous = Contract.of("works", id="str", fwci="float")
    previous.extended(title="str").check_succeeds(previous)
    for incompatible in (
        Contract.of("works", id="str"),
        Contract.of("works", id="str", fwci="int"),
    ):
        with pytest.raises(ContractError, match="fwci"):
            incompatible.check_succeeds(previous)


def test_all_contracts_round_trip_through_files_and_rows(spark, sample_data, tmp_path):
    contracts = Catalogue(spark, sample_data / "sf0.001").contracts()
    assert len(contracts) == 21
    assert all(contract.fields[0] == ("id", "str") for contract in contracts)
    write_contracts(spark, contracts, str(tmp_path))
    assert set(read_contracts(spark, str(tmp_path))) == set(contracts)
    assert contracts_from_rows(contracts_to_rows(spark, contracts)) == contracts


def test_manually_edited_contract_is_readable_and_not_overwritten(spark, tmp_path):
    contract = Contract.of("works", id="str", year="str")
    (path,) = write_contracts(spark, [contract], str(tmp_path))
    file = tmp_path / "works.json"
    file.write_text(file.read_text().replace('"year": "str"', '"year": "int"'))
    with pytest.raises(FileExistsError):
        write_contracts(spark, [contract], str(tmp_path))
    assert read_contract(spark, path) == Contract.of("works", id="str", year="int")
