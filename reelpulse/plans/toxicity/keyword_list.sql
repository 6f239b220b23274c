-- The built-in rude words.
SELECT ['hate', 'stupid', 'idiot', 'moron', 'kill', 'die', 'worst', 'terrible',
        'awful', 'disgusting', 'pathetic', 'loser', 'trash', 'garbage'] AS keywords
