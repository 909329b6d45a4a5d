-- Legs between two hubs, upper-cased but not stripped.
SELECT leg_id, ORIGIN, DEST FROM flight_legs
WHERE upper(ORIGIN) IN ('DFW', 'LGA', 'JFK', 'PHL', 'DCA', 'CLT', 'MIA', 'ORD', 'PHX', 'LAX') AND upper(DEST) IN ('DFW', 'LGA', 'JFK', 'PHL', 'DCA', 'CLT', 'MIA', 'ORD', 'PHX', 'LAX')
