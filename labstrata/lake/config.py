"""Path configuration for the data lake's layers."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import date
from urllib.parse import quote

HOT = "hot"
REJECTED = "rejected"


class ConfigError(ValueError):
    """Raised when a required lake path is missing."""


@dataclass(frozen=True)
class LakeConfig:
    """Storage locations of a data lake, as paths or URIs. All are required.

    Attributes:
        stage: source files awaiting ingestion.
        raw: one Parquet table per kind of file, with fields stored as strings.
        curated: the valid (`hot`) and `rejected` rows of each raw table.
        service: joined tables and extracts for analysts.
        history: the path prefix of the dated folders that retain ingested files.
    """

    stage: str = ""
    raw: str = ""
    curated: str = ""
    service: str = ""
    history: str = ""

    def __post_init__(self) -> None:
        if missing := [
            field.name for field in fields(self) if not getattr(self, field.name)
        ]:
            raise ConfigError(f"Missing lake paths: {', '.join(missing)}")

    @classmethod
    def under(cls, root: str) -> "LakeConfig":
        """Create a config with all folders under one root."""
        return cls(
            **{field.name: f"{root.rstrip('/')}/{field.name}" for field in fields(cls)}
        )

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "LakeConfig":
        """The lake named by STAGE_PATH, RAW_PATH, CURATED_PATH, SERVICE_PATH and HISTORY_PATH."""
        variables = {field.name: f"{field.name.upper()}_PATH" for field in fields(cls)}
        if missing := [
            variable for variable in variables.values() if not environment.get(variable)
        ]:
            raise ConfigError(f"These variables are not set: {', '.join(missing)}")
        return cls(
            **{
                name: environment[variable].rstrip("/")
                for name, variable in variables.items()
            }
        )

    def with_stage(self, stage: str) -> "LakeConfig":
        """Return a copy of this config with a different stage folder."""
        return replace(self, stage=stage)

    @property
    def control(self) -> str:
        """The folder for job metadata: progress, load errors and quarantined lines."""
        return f"{self.raw}/_control"

    def raw_table(self, table: str) -> str:
        """Return the path of a raw table."""
        return f"{self.raw}/{safe_folder_name(table)}"

    def curated_folder(self, table: str) -> str:
        """Return the parent folder of a curated table's zones."""
        return f"{self.curated}/{safe_folder_name(table)}"

    def curated_table(self, table: str, zone: str = HOT) -> str:
        """Return the path of one zone of a curated table."""
        return f"{self.curated_folder(table)}/{zone}"

    def service_table(self, table: str) -> str:
        """Return the path of a service table or extract."""
        return f"{self.service}/{table}"

    def history_folder(self, load_date: date) -> str:
        """Return the history folder for files loaded on the given date."""
        return f"{self.history}-{load_date:%Y%m%d}"


def safe_folder_name(table: str) -> str:
    """Escape a sender-supplied table name as one non-hidden folder name, preventing path traversal."""
    return quote(table, safe="").replace(".", "%2E")
