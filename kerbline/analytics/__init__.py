"""Analyses behind the KPIs: revenue, fleet, demand, the branch network and customers."""
