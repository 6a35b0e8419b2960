"""portolan: a Spark-native load and modelling engine for traveller-arrival warehouses.

Raw arrival records, city demographics, airport lists, monthly city
temperatures and code dictionaries are cleaned, checked, keyed and
modelled as a star schema with lazy DataFrame plans.  Nothing is collected
to the Spark driver; every job is a Catalyst plan that scales with its input.
"""

__version__ = "0.1.0"
