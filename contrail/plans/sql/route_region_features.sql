SELECT Origin, Dest, OriginState, DestState, concat_ws('-', Origin, Dest) AS Route, concat_ws('-', OriginState, DestState) AS StatePair,
  CASE WHEN OriginState IS NOT NULL AND DestState IS NOT NULL AND OriginState = DestState THEN 1 ELSE 0 END AS IntraStateRouteFlag,
  (CASE WHEN OriginState IN ('CT', 'ME', 'MA', 'NH', 'RI', 'VT', 'NJ', 'NY', 'PA') THEN 'Northeast' WHEN OriginState IN ('IL', 'IN', 'MI', 'OH', 'WI', 'IA', 'KS', 'MN', 'MO', 'NE', 'ND', 'SD') THEN 'Midwest' WHEN OriginState IN ('DE', 'FL', 'GA', 'MD', 'NC', 'SC', 'VA', 'DC', 'WV', 'AL', 'KY', 'MS', 'TN', 'AR', 'LA', 'OK', 'TX') THEN 'South' WHEN OriginState IN ('AZ', 'CO', 'ID', 'MT', 'NV', 'NM', 'UT', 'WY', 'AK', 'CA', 'HI', 'OR', 'WA') THEN 'West' WHEN OriginState IN ('PR', 'VI', 'GU', 'TT') THEN 'Other' ELSE 'Unknown' END) AS OriginRegion, (CASE WHEN DestState IN ('CT', 'ME', 'MA', 'NH', 'RI', 'VT', 'NJ', 'NY', 'PA') THEN 'Northeast' WHEN DestState IN ('IL', 'IN', 'MI', 'OH', 'WI', 'IA', 'KS', 'MN', 'MO', 'NE', 'ND', 'SD') THEN 'Midwest' WHEN DestState IN ('DE', 'FL', 'GA', 'MD', 'NC', 'SC', 'VA', 'DC', 'WV', 'AL', 'KY', 'MS', 'TN', 'AR', 'LA', 'OK', 'TX') THEN 'South' WHEN DestState IN ('AZ', 'CO', 'ID', 'MT', 'NV', 'NM', 'UT', 'WY', 'AK', 'CA', 'HI', 'OR', 'WA') THEN 'West' WHEN DestState IN ('PR', 'VI', 'GU', 'TT') THEN 'Other' ELSE 'Unknown' END) AS DestRegion FROM flight_records
