SELECT * FROM tagged_orders WHERE origin = 'feed'
