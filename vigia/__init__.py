"""vigia: Spark jobs over dated, geolocated crime-victim records.

The package cleans and recodes raw victim reports, aggregates them into a
gap-free neighbourhood x month x category panel, cuts the panel into
time-ordered training windows, fits and scores a shared recurrent forecaster
as distributed Spark jobs, and answers the map page's filter, search and
sampling queries.  Every operator is a DataFrame -> DataFrame function that
composes with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
