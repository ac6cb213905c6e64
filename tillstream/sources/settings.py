"""Settings that must not change between runs because stored data or state depends on them."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tillstream.sources.folders import HadoopDirectory


class WriteOnceSettings:
    """Settings stored with a table or checkpoint, each recorded by the first run that uses it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = str(location)
        self._markers = HadoopDirectory(spark, self._location) / "_settings"

    def recorded(self, name: str) -> str | None:
        """Return the recorded value of a setting as a string, or ``None`` if it is unset."""
        markers = self._markers.names(f"{name}=")
        return unquote(markers[0].removeprefix(f"{name}=")) if markers else None

    def require(self, **settings: object) -> None:
        """Record new settings, and raise ``ValueError`` if any differs from its recorded value."""
        for name, value in settings.items():
            recorded = self.recorded(name)
            if recorded is None:
                (self._markers / f"{name}={quote(str(value), safe='')}").touch()
            elif recorded != str(value):
                raise ValueError(
                    f"{self._location} was built with {name}={recorded} and cannot go on"
                    f" with {name}={value}; keep the setting or choose a new location"
                )
