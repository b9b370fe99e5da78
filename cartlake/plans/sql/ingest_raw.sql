SELECT id, timestamp, event_type, user_id, product_id, quantity,
       if(len(items) = 0, '',
          array_to_string(list_transform(items, lambda line: concat(line.product_id, ':', line.quantity)), ','))
           AS items_text,
       total
FROM messages
