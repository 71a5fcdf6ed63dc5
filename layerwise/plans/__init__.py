"""Warehouse models: each module builds one domain's layers as DataFrame
plans (taxi, wards, map features, zonal statistics, weather, finance,
stores) and the star schema that ties them together."""
