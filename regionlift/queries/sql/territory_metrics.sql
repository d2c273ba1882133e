SELECT *, {rates} FROM (SELECT tv_region, {measures} FROM labelled GROUP BY ALL)
