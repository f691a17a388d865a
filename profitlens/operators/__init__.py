"""DataFrame -> DataFrame operators of the attribution workload."""
